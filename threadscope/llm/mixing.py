"""Mixing document sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, up to a number of epochs over its own
documents. What a full source cannot take is shared out among the others by weight, until none is
above its limit. Documents are then repeated whole: each as often as its source's target allows for
all, and those first in a seeded order once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.tables import table, written

BITS = 60        # of a document's place in the seeded order
STEP = 12        # bits by which one pass narrows the last place that is taken


def word_count(text: Column | str) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add `target` to rows of source, source_size and weight.

    The targets add up to `share` times all sizes, or less if every source is full. Each pass
    counts the sources that the level of the last one fills; they keep their limit, and the rest
    is dealt to the others by weight. Only sums reach the driver.
    """
    size, weight = F.col("source_size"), F.col("weight")
    total = sources.agg(F.sum(size)).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = weight * level > size * max_epochs
        now = sources.agg(F.count_if(above).alias("full"), F.sum(F.when(above, size)).alias("taken"),
                          F.sum(F.when(~above, weight)).alias("weight")).first()
        if now.full == full or not now.weight:
            return sources.withColumn("target", F.least(weight * level, (size * max_epochs).cast("double")))
        full, level = now.full, (share * total - max_epochs * (now.taken or 0)) / now.weight


def _same_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null equals null."""
    renamed = sources.withColumnRenamed("source", "_source")
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _narrowed(rows: DataFrame, bounds: DataFrame, bits: int) -> DataFrame:
    """The range of 2**bits places, within that of `bounds`, in which each source's words run out.

    `bounds` has source, low (where its range of 2**(bits + STEP) places starts) and rest, the words
    still to take from there. The window sees at most 2**STEP sums a source.
    """
    cell = F.shiftright("place", bits)
    inside = _same_source(rows, bounds).where(F.shiftright("place", bits + STEP) == F.shiftright("low", bits + STEP))
    sums = inside.groupBy("source", "rest", cell.alias("cell")).agg(F.sum("size").alias("size"))
    until = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
    return written(sums.withColumn("until", until).where(
        (F.col("until") - F.col("size") <= F.col("rest")) & (F.col("rest") < F.col("until"))).select(
        "source", F.shiftleft("cell", bits).alias("low"), (F.col("rest") - F.col("until") + F.col("size")).alias("rest")))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2, seed: int = 11) -> DataFrame:
    """How often each document is in a mix of `share` times all words.

    `docs` has doc_id, text and source, `weights` has source and weight (missing, null or negative:
    0). Returns doc (all columns of the row), size (its words), source_size, target (words that
    its source should give) and copies. The words taken from a source differ from its target by
    half a document at most. `repeated` makes the mix itself.

    A null source is one like any other. Rows without words have size 0 and any number of copies.
    Rows that repeat both doc_id and text are taken equally often. The order depends on seed,
    doc_id and text only, so a repeated run takes the same rows.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - BITS)
    sized = docs.select(F.struct("*").alias("doc"), "source", word_count("text").alias("size"), place.alias("place"))
    first = BITS - STEP
    cells = written(sized.groupBy("source", F.shiftleft(F.shiftright("place", first), first).alias("place")).agg(F.sum("size").alias("size")))
    sizes = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    each = weights.groupBy("source").agg(F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight"))
    weighed = written(_same_source(sizes, each, "left").fillna(0.0, ["weight"]))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = written(water_fill(weighed, share, max_epochs).drop("weight").withColumn("whole", whole))
    rest = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    bounds = _narrowed(cells, targets.select("source", F.lit(0).cast("long").alias("low"), rest.alias("rest")), first)
    bounds = _narrowed(sized.drop("doc"), bounds, first - STEP)
    last = _same_source(sized.drop("doc"), bounds).where(F.shiftright("place", first - STEP) == F.shiftright("low", first - STEP))
    last = last.groupBy("source", "low", "rest", "place").agg(F.sum("size").alias("size"))
    until = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    nearer = last.withColumn("until", until).withColumn("taken", 2 * F.col("until") - F.col("size") <= 2 * F.col("rest"))
    ends = nearer.groupBy("source").agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("place") + 1)), F.min("low")).alias("end"))
    plan = written(_same_source(targets, ends, "left"))
    extra = F.coalesce(F.col("place") < F.col("end"), F.lit(False)).cast("long")
    return _same_source(sized, plan).select("doc", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows of a mix, each as often as it is in it, with the columns of the documents."""
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def cyclic_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """Weights for the sources of `docs` in code point order, null last: those of `cycle`, over and over.

    Sources are numbered within sorted ranges, so that any number of them can be ranked.
    """
    order = F.col("source").asc_nulls_last()
    ranges = written(docs.select("source").distinct().repartitionByRange(order).sortWithinPartitions(order).select(
        "source", F.monotonically_increasing_id().alias("at")))
    ranges = ranges.select("source", F.shiftright("at", 33).alias("range"), F.col("at").bitwiseAND((1 << 33) - 1).alias("at"))
    counts = ranges.groupBy("range").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = ranges.join(counts.select("range", before.alias("before")), "range")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("source", F.get(weights, ((F.col("before") + F.col("at")) % len(cycle)).cast("int")).alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, sources weighing 3, 1 and 2 in turn."""
    docs = table(spark, folder, "documents")
    return mix(docs, cyclic_weights(docs, [3, 1, 2])).select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
