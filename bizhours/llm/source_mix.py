"""Mixing documents of many sources so that each source makes up its target share of the words.

The mix is a schedule of slots. Slot ``i`` takes the fractional part of ``i`` times the golden
ratio, a sequence that covers the unit interval evenly from its start on, and maps it through the
cumulative targets to a source; so every stretch of the mix, not just the whole, is close to the
targets. A source's documents, in shuffled order and repeated as often as needed, are cut into
blocks of equal numbers of words, one for each of its slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizhours.llm.tables import sent, stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
SLOT = 4096  # words in a slot, about
PART = 1024  # slots in a file of mixed documents
CELLS = 4096  # of the unit interval, where points and sources meet


def _before(df: DataFrame, key: str, bucket: str, order: list[str], value: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over the earlier rows of its key.

    Sums run within buckets and over the buckets' totals, so no key has to fit one task.
    """
    own = F.sum(value).over(Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col(value)
    totals = df.groupBy(key, bucket).agg(F.sum(value).alias("total"))
    earlier = F.sum("total").over(Window.partitionBy(key).orderBy(bucket)) - F.col("total")
    totals = totals.select(key, bucket, earlier.alias("earlier"))
    return df.withColumn("own", own).join(totals, [key, bucket]).withColumn("before", F.col("own") + F.col("earlier")).drop("own", "earlier")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, repeat: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's number and ``target`` words.

    Sources by code point, null last, take ``weights`` in turn and share ``total`` times all words
    by weight. A target stops at ``repeat`` times its source's size; what is left over is shared
    among the others by weight, until no target is above.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("number") % len(weights) + 1)
    ranked = (
        sizes.withColumn("number", number - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(repeat))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    # sources fill up in the order of full_at; the level is where the rest share what is left
    filling = Window.orderBy("full_at", "number")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(total) - (F.sum("most").over(filling) - F.col("most"))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.col("level"))).over(everything))
        .select("number", "source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))
    )


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, the ``number`` of its source and its ``rank`` among the source's slots.

    Sources so small that no point falls to them get one slot after the others.
    """
    spark = targets.sparkSession
    upto, everything = F.sum("target").over(Window.orderBy("number")), F.sum("target").over(Window.partitionBy())
    shares = targets.where("target > 0").select("number", ((upto - F.col("target")) / everything).alias("low"), (upto / everything).alias("high"))
    shares = stored(shares, "source-shares")
    cell = F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell")
    points = spark.range(slots).select(F.col("id").alias("slot"), F.pmod((F.col("id") + 1) * GOLDEN, F.lit(1.0)).alias("point"))
    taken = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(shares.select("number", "low", "high", cell), "cell")
        .where("low <= point and point < high")
        .select("slot", "number")
    )
    missed = shares.join(taken, "number", "left_anti").select((F.col("number") + slots).alias("slot"), "number")
    dealt = taken.union(missed).withColumn("bucket", F.floor(F.col("slot") / 65536)).withColumn("one", F.lit(1))
    return _before(dealt, "number", "bucket", ["slot"], "one").select("slot", "number", F.col("before").alias("rank"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, repeat: float = 2, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (``doc_id``, ``text``, ``source``), and the documents it draws on.

    The mix has ``slot``, ``doc_key``, ``copy`` (0 for the first use of a document), ``low`` and
    ``high``: the slot holds these words of the document. Slots in order are the training order.
    The second table has one row per row of ``docs``: ``doc_key``, ``doc_id``, ``size`` in words,
    ``source``, ``source_size`` and ``target``. Targets are those of :func:`source_targets`, met
    to the word; no document is used more than ``repeat`` times. Texts that are null or blank have
    size 0 and are in no slot. The same rows and ``seed`` give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, repeat), "source-targets")
    summary = targets.agg(F.sum("target"), F.count("*")).first()
    slots = max(int((summary[0] or 0) // SLOT), 100 * summary[1])

    placed = sized.withColumnRenamed("source", "name").join(targets, F.col("name").eqNullSafe(F.col("source"))).drop("name")
    placed = placed.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).withColumn("bucket", F.shiftrightunsigned("draw", 54))
    placed = stored(_before(placed, "number", "bucket", ["draw", "doc_id", "size"], "size"), "shuffled-documents")
    key = F.struct("number", "before", "size", "doc_id")

    plan = stored(schedule(targets, slots), "slots")
    counts = plan.groupBy("number").agg(F.count("*").alias("slots"))
    words = F.round("target").cast("long")
    begin = F.col("copy") * F.col("source_size") + F.col("before")
    uses = (
        placed.where("size > 0")
        .join(counts, "number")
        .withColumn("words", words)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.floor(F.col("words") / F.col("source_size")))))
        .withColumn("begin", begin)
        .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("words")))
        .where("begin < end")
        # the first `longer` slots of a source have one word more than the others
        .withColumn("each", F.expr("words div slots"))
        .withColumn("longer", F.expr("words % slots"))
        .withColumn("rank", F.explode(F.sequence(_slot_of(F.col("begin")), _slot_of(F.col("end") - 1))))
        .withColumn("opens", F.col("rank") * F.col("each") + F.least("rank", "longer"))
        .withColumn("closes", (F.col("rank") + 1) * F.col("each") + F.least(F.col("rank") + 1, F.col("longer")))
    )
    mixed = uses.join(plan, ["number", "rank"]).select(
        "slot",
        key.alias("doc_key"),
        "copy",
        (F.greatest("begin", "opens") - F.col("begin")).alias("low"),
        (F.least("end", "closes") - F.col("begin")).alias("high"),
    )
    return mixed, placed.select(key.alias("doc_key"), "doc_id", "size", "source", "source_size", "target")


def _slot_of(word: Column) -> Column:
    """Rank of the slot that holds a word of the source's endless text."""
    longer = F.col("longer") * (F.col("each") + 1)
    rest = F.floor((word - F.col("longer")) / F.greatest(F.col("each"), F.lit(1)))
    return F.when(word < longer, F.floor(word / (F.col("each") + 1))).otherwise(rest)


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """For each row of ``docs``, how many words the mix takes from it, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source), ``taken`` and
    ``first_slot``, where the mix first uses the row, null if it never does; ``options`` are those
    of :func:`mix_sources`.
    """
    mixed, known = mix_sources(docs, **options)
    taken = mixed.groupBy("doc_key").agg(F.sum(F.col("high") - F.col("low")).alias("taken"), F.min("slot").alias("first_slot"))
    sized = known.where("size > 0").join(taken, "doc_key", "left").unionByName(known.where("size = 0"), allowMissingColumns=True)
    return sized.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix uses it; ``options`` are those of :func:`mix_sources`.

    Rows come in the order of the mix, by the slot in which each use begins, so the files written
    from them hold every source at its share from the first file on.
    The last document of a source ends with the word that reaches the target; its white space
    becomes single spaces there, and ``n_chars``, if there is such a column, follows. Rows that
    share an id are each written for every use of that id.
    """
    mixed, _ = mix_sources(docs, **options)
    uses = mixed.groupBy("doc_key", "copy").agg(F.max("high").alias("words"), F.min("slot").alias("slot"))
    cut_at = F.when(F.col("words") < F.col("doc_key.size"), F.col("words")).alias("words")
    uses = stored(uses.select(F.col("doc_key.doc_id").alias("used_id"), cut_at, "slot", "copy", F.col("doc_key.before").alias("before")), "uses")
    parts = (uses.agg(F.max("slot")).first()[0] or 0) // PART + 1
    document = F.struct("*").alias("document")
    joined = docs.select(document).join(sent(uses), F.col("document.doc_id").eqNullSafe(F.col("used_id")))
    text = F.col("document.text")
    cut = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)), F.lit(1), F.col("words").cast("int")), " ")
    part = F.expr(f"cast(slot div {PART} as int)")
    joined = joined.repartitionById(parts, part).sortWithinPartitions("slot", "copy", "before", "used_id")
    columns = {c: F.col(f"document.`{c}`") for c in docs.columns}
    columns["text"] = F.when(F.col("words").isNull(), text).otherwise(cut)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("words").isNull(), columns["n_chars"]).otherwise(F.length(cut).cast(docs.schema["n_chars"].dataType))
    return joined.select([value.alias(c) for c, value in columns.items()])
