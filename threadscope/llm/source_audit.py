"""How far the sources of a language differ in their words.

Each text is read by one byte translation, which lowers ASCII letters and blanks out all other
ASCII characters, a split and a counter. The counts are summed sparsely per language, source and
term. A chi-squared-like divergence of smoothed frequencies, in exact integers, then compares
every source with the others and with its language as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.tables import table, written

FLUSH = 1 << 20        # terms a task holds before it passes on their sums
CELLS = 1 << 21        # terms times sources that one group compares
PAIRS = 1 << 21        # pairs of sources that one group returns
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def term_counts(text: bytes) -> Counter:
    """Occurrences of each term, a run of ASCII letters (lowered) and non-ASCII characters, in UTF-8."""
    return Counter(text.translate(_TERM_BYTES).split())


def group_term_counts(docs: DataFrame) -> DataFrame:
    """Columns lang, source, term, n (occurrences) and docs (documents that have the term), in several partial rows.

    Every group also has the term '' with n = 0 and its number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, owners, lengths, terms, counts = {}, [], [], [], []

        def summed() -> pa.RecordBatch:
            names = list(groups)
            found = pa.table({"group": np.repeat(np.array(owners, np.int64), lengths), "term": pa.array(terms, pa.binary()),
                              "n": pa.array(counts, pa.int64())}).group_by(["group", "term"]).aggregate([("n", "sum"), ("n", "count")])
            lang, source = (pa.array([g[i] for g in names], pa.string()).take(found["group"].combine_chunks()) for i in (0, 1))
            for held in (groups, owners, lengths, terms, counts):
                held.clear()
            return pa.RecordBatch.from_arrays([lang, source, *(found[c].combine_chunks() for c in ("term", "n_sum", "n_count"))],
                                              ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = term_counts(text)
                found[b""] = 0
                owners.append(groups.setdefault((lang, source), len(groups)))
                lengths.append(len(found))
                terms.extend(found)
                counts.extend(found.values())
                if len(terms) >= FLUSH:
                    yield summed()
        if terms:
            yield summed()

    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = docs.select(filled("lang"), filled("source"), filled("text").cast("binary"))
    return rows.mapInArrow(count, "lang string, source string, term binary, n long, docs long").withColumn("term", F.col("term").cast("string"))


def _frequency(n: str, total: str) -> Column:
    """1 + the smoothed relative frequency in billionths, rounded down; decimals hold the products of any corpus."""
    return F.expr(f"1 + CAST(1000000000 AS DECIMAL(10, 0)) * CAST({n} + 1 AS DECIMAL(20, 0)) div CAST(greatest({total} + terms, 1) AS DECIMAL(20, 0))")


def _pair_sums(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Columns lang, a, b and value: divergence of source number a from source number b, for all pairs of a language.

    The terms of a language are dealt into blocks, each a table of sources by terms in one task;
    with very many sources, the pairs of a block are dealt out too.
    """
    shape = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms"))
    shape = written(shape.select(
        "lang", F.ceil(F.greatest(F.col("terms") * F.col("sources") / CELLS, F.lit(1))).alias("blocks"),
        F.ceil(F.greatest(F.col("sources") * F.col("sources") / PAIRS, F.lit(1))).alias("shares")))
    every = groups.join(shape, "lang").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "number",
                                              F.lit("").alias("term"), _frequency("0", "total").alias("p"), "shares")
    seen = entries.join(shape, "lang").select("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "number", "term", "p", "shares")
    dealt = every.unionByName(seen).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        absent, held = rows[rows.term == ""].sort_values("number"), rows[rows.term != ""]
        at, names = pd.factorize(held.term)
        p = np.repeat(absent.p.to_numpy()[:, None], len(names), axis=1)
        p[held.number.to_numpy(), at] = held.p
        mine = range(int(rows.share.iloc[0]), len(p), int(rows.shares.iloc[0]))
        sums = [((p[a] - p) ** 2 // p).sum(axis=1) for a in mine]
        return pd.DataFrame({"lang": rows.lang.iloc[0], "a": np.repeat(np.array(mine, np.int64), len(p)),
                             "b": np.tile(np.arange(len(p)), len(mine)), "value": np.concatenate(sums) if sums else np.zeros(0, np.int64)})

    return dealt.groupBy("lang", "block", "share").applyInPandas(compare, "lang string, a long, b long, value long").where(
        "a != b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Divergence between the sources of each language and the terms that set a source apart.

    `docs` has text, lang and source; nulls count as empty. A language's terms are those in at
    least `min_docs` of its documents. With p and q the smoothed frequencies of a term in
    billionths, a term adds floor((p - q)**2 / q). Returns lang, source, part, item, value and rank:

    - part `pair`: for every other source of the language (item), the sum over all terms
    - part `term`: the `top` terms that the source uses more often than its language does

    Ranks go by falling value, then item. Sources without any term are compared like the others;
    a language without terms has values of 0. Repeated rows count each time. The work of the pairs
    grows with the square of a language's sources, as the result does.
    """
    together = Window.partitionBy("lang", "term")
    counts = group_term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = written(counts.select(
        "lang", "source", "term", "n", F.sum("docs").over(together).alias("docs"), F.sum("n").over(together).alias("lang_n"),
        ((F.min("source").over(together) == F.col("source")) & (F.col("term") != "")).alias("first")).where(
        (F.col("docs") >= min_docs) | (F.col("term") == "")))
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1
    groups = written(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang").withColumn("number", number))
    entries = kept.where("term != ''").join(groups, ["lang", "source"]).withColumns(
        {"p": _frequency("n", "total"), "q": _frequency("lang_n", "lang_total")})
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    names = groups.select("lang", "number", "source")
    pairs = _pair_sums(entries, groups).join(names.withColumnRenamed("number", "a"), ["lang", "a"]).join(
        names.select("lang", F.col("number").alias("b"), F.col("source").alias("item")), ["lang", "b"])
    terms = entries.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    parts = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
             for part, rows in (("pair", pairs), ("term", terms))]
    return parts[0].unionByName(parts[1].where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(table(spark, folder, "documents"))
