"""CSV outputs: a folder of part files that, read in part order, form one CSV with one header.

Rows are rendered with Spark's own CSV generator (``to_csv``): a field is quoted when it holds a
comma, a double quote or a line break, inner quotes are doubled, null is an empty unquoted field
and an empty string is written as ``""``; white space is kept. The header is one extra partition
placed before the data partitions, so it lands alone in the first part file while the data is
written by as many tasks as it has partitions; nothing is funnelled through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Text no field can hold; marks an empty unquoted field as null when reading back.
_NULL_MARK = "\u0000"

READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "multiLine": "true",
    "nullValue": _NULL_MARK,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# The first part file of an output holds only the header line.
HEADER_PART = "part-00000-"


def csv_header(names: Sequence[str]) -> str:
    for n in names:
        if any(ch in n for ch in ',"\r\n'):
            raise ValueError(f"column name {n!r} needs quoting")
    return ",".join(names)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder at ``path`` with one header line, replacing what is there."""
    spark = df.sparkSession
    header = spark.range(1, numPartitions=1).select(F.lit(csv_header(df.columns)).alias("value"))
    body = df.select(F.to_csv(F.struct(*[F.col(c).cast("string") for c in df.columns]), WRITE_OPTIONS).alias("value"))
    header.unionByName(body).write.mode("overwrite").text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a CSV folder written by :func:`write_csv`, typed by ``schema``."""
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return raw.where(~F.col("_metadata.file_name").startswith(HEADER_PART)).select(*schema.fieldNames())
