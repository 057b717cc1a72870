"""Removing runs of lines that repeat an earlier passage, found by winnowing.

Every `shingle` lines in a row are hashed, and of every `window` such hashes in a row the
smallest is a fingerprint, so a repeated run of shingle + window - 1 lines always shares one.
A line of many words is a passage by itself and has its own fingerprint.
A fingerprint leads to its first occurrence; from there the match is followed line by line in
both directions, and the later copy is deleted. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.tables import row_key, table


def _shingles(shingle: int) -> Column:
    """Structs (hash, at) of every `shingle` line hashes in a row."""
    return F.expr(f"""if(size(lines) < {shingle}, array(), transform(sequence(0, size(lines) - {shingle}),
        i -> struct(xxhash64(slice(lines, i + 1, {shingle})) as hash, int(i) as at)))""")


def _minima(window: int) -> Column:
    """The smallest of every `window` shingles in a row, each once."""
    return F.expr(f"""array_distinct(transform(sequence(0, greatest(size(hashes) - {window}, 0)),
        i -> array_min(slice(hashes, i + 1, {window}))))""")


def repeated_lines(docs: DataFrame, shingle: int = 2, window: int = 2, words: int = 50) -> DataFrame:
    """Columns k1, k2 (see tables.row_key) and deleted, the positions of lines to delete, from 0.

    Of equal lines, the one in the row with the smallest key counts as the earliest.
    """
    many = rf"^\s*+(?:\S++\s++){{{words - 1}}}\S"
    lines = docs.where(F.col("text").isNotNull()).select(
        *row_key(), F.transform(F.split("text", "\n"), lambda x: F.xxhash64(x)).alias("lines"),
        F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.when(x.rlike(many), i)), lambda i: i.isNotNull()).alias("long")).where(
        (F.size("lines") >= shingle) | (F.size("long") > 0))
    single = F.expr("transform(long, i -> struct(xxhash64(slice(lines, i + 1, 1)) as hash, i as at))")
    marks = lines.select("k1", "k2", _shingles(shingle).alias("hashes"), single.alias("single")).select(
        "k1", "k2", F.explode(F.concat(_minima(window), "single")).alias("mark")).where("mark is not null").select("k1", "k2", "mark.hash", "mark.at")
    first = marks.groupBy("hash").agg(F.min(F.struct("k1", "k2", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    trails = marks.join(first, "hash").where(F.struct("k1", "k2", "at") > F.col("first")).select(
        "k1", "k2", F.col("first.k1").alias("s1"), F.col("first.k2").alias("s2"), (F.col("at") - F.col("first.at")).alias("shift")).distinct()
    source = lines.select(F.col("k1").alias("s1"), F.col("k2").alias("s2"), F.col("lines").alias("source")).dropDuplicates(["s1", "s2"])
    own = lines.dropDuplicates(["k1", "k2"])
    both = trails.join(source, ["s1", "s2"]).join(own, ["k1", "k2"])
    same = F.expr("""filter(sequence(greatest(shift, 0), least(size(lines), size(source) + shift) - 1),
        i -> lines[int(i)] = source[int(i - shift)])""")
    run = F.expr(f"""filter(same, (x, i) -> array_contains(long, int(x)) or exists(sequence(greatest(i - {shingle - 1}, 0), i),
        j -> j + {shingle - 1} < size(same) and same[int(j + {shingle - 1})] - same[int(j)] = {shingle - 1}))""")
    return both.select("k1", "k2", "long", same.alias("same")).select("k1", "k2", F.explode(run).alias("at")).distinct().groupBy(
        "k1", "k2").agg(F.collect_list("at").alias("deleted"))


def dedup_lines(docs: DataFrame, shingle: int = 2, window: int = 2, words: int = 50) -> DataFrame:
    """`docs` with later copies of repeated runs of lines cut from the column text.

    Runs of at least `shingle` lines go wherever a fingerprint leads to them, and every run of
    shingle + window - 1 lines has one, as has every single line of at least `words` words. A copy
    of each line always stays. All rows and other columns stay as they are; n_lines and n_deleted
    are added (or replaced). A text that is wholly repeated becomes empty, a null text stays null
    with 0 lines. Rows that repeat both doc_id and text are one document and are all cut alike.
    """
    k1, k2 = (f"_line_dedup_{i}" for i in (1, 2))
    keys = row_key()
    found = repeated_lines(docs, shingle, window, words).select(
        F.col("k1").alias(k1), F.col("k2").alias(k2), F.col("deleted").alias("_line_dedup_gone"))
    rows = docs.withColumns({k1: keys[0], k2: keys[1]}).join(found, [k1, k2], "left")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(F.transform(lines, lambda x, i: F.when(~F.array_contains("_line_dedup_gone", i), x)),
                                 lambda x: x.isNotNull()), "\n")
    gone = F.coalesce(F.size("_line_dedup_gone"), F.lit(0))
    return rows.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)), "n_deleted": F.when(gone > 0, gone).otherwise(0),
        "text": F.when(gone > 0, kept).otherwise(F.col("text"))}).drop(k1, k2, "_line_dedup_gone")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that repeat an earlier document."""
    return dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))
