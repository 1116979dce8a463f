"""Allow and block rules over web addresses.

As in browser block lists, each address is expanded into its host suffixes joined with its path
prefixes (``a.example.org/x/``, ``example.org/x/``, ``org/x/``, ``a.example.org/`` ...), the
expansions meet the rules in an equi-join on a short hash prefix, and full digests confirm the
hits. Only as many host labels and path levels are expanded as some rule has, so a hostile address
with thousands of slashes costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of an address; both empty for null or without ``://``."""
    known = F.coalesce(url.contains("://"), F.lit(False))
    rest = F.regexp_replace(url, r"^(?s:.*?)://", "")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(known, host).otherwise(""), F.when(known, path).otherwise("")


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict of every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its host
    and all subdomains where the address's path starts with the rule's path. The longest fitting
    rule wins; of equally long ones ``block``, then the alphabetically first. Without a rule,
    ``rule`` is null and the verdict is ``default``. One row per row of ``pages``, repeats
    included; a null address has an empty host and path.
    """
    rule_keys = (
        rules.select(F.coalesce("host", F.lit("")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
        .distinct()
        .withColumn("digest", F.sha2(F.concat("rule_host", F.regexp_extract("rule_path", r"^(?s:.*/)?", 0)), 256))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    reach = rule_keys.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(_count(F.col("rule_path"), "/"))).first()
    labels, levels = (reach[0] or 0), (reach[1] or 0)

    host, path = host_and_path(F.col("url"))
    seen = pages.select("page_id", host.alias("host"), path.alias("path"))
    suffixes = [F.when(_count(F.col("host"), ".") >= n - 1, F.substring_index("host", ".", -n)) for n in range(1, labels + 1)]
    folders = [F.lit("")] + [
        F.when(_count(F.col("path"), "/") >= n, F.concat(F.substring_index("path", "/", n), F.lit("/"))) for n in range(1, levels + 1)
    ]
    found = (
        seen.select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(F.array_compact(F.array(*suffixes)) if suffixes else F.array().cast("array<string>")))
        .withColumn("folder", F.explode(F.array_compact(F.array(*folders))))
        .withColumn("full", F.sha2(F.concat("suffix", "folder"), 256))
        .withColumn("short", F.substring("full", 1, 8))
        .join(rule_keys, "short")
        .where((F.col("full") == F.col("digest")) & F.col("path").startswith(F.col("rule_path")))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .groupBy("host", "path")
        .agg(F.min(F.struct(-F.length("rule"), F.col("rule_verdict") != "block", "rule", "rule_verdict")).alias("best"))
    )
    return seen.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )

