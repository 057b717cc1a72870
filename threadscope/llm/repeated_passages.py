"""Removing passages that occur more than once, byte by byte, by a depth-limited radix sort.

Two suffixes matter to each other only if they agree for `depth` bytes, so suffixes are never
ordered beyond that. Each pass deals them out by a longer part of their first `depth` bytes,
from the most to the least selective: a short string chosen by the content itself, then what a
block of neighbouring suffixes has in common, then all `depth` bytes. Groups of one leave after
every pass, and suffixes that can only stay together travel as one row. The groups that are left
are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.tables import row_key, table

SEGMENT = 1 << 20
BLOCK = 16
#: Documents up to which a list of keys is sent to every task; longer ones are joined by a shuffle.
BROADCAST_KEYS = 2_000_000
SUFFIXES = "core long, whole binary, k1 long, k2 long, first long, last long, pivot long, alone boolean"
_NAMES = [field.split()[0] for field in SUFFIXES.split(", ")]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(29).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size, base)
    out[0] = 1
    return np.multiply.accumulate(out)


class Pivots:
    """Finds in every window of `depth` bytes the substring of `size` bytes with the smallest hash."""

    def __init__(self, depth: int):
        self.depth, self.size = depth, max(1, depth // 5)
        self.up, self.down = _powers(_BASE, SEGMENT + depth), _powers(_INVERSE, SEGMENT + depth)

    def runs(self, data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """First and last start of windows that share a pivot, the pivot's place and its hash."""
        k, width = self.size, self.depth - self.size + 1
        for begin in range(0, len(data) - self.depth + 1, SEGMENT):
            b = np.frombuffer(data, np.uint8, min(SEGMENT + self.depth - 1, len(data) - begin), begin)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[b] * self.up[:len(b)])])
            hashes = (total[k:] - total[:-k]) * self.down[:len(b) - k + 1]
            hashes ^= hashes >> np.uint64(31)
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            low = np.uint64((1 << 21) - 1)
            ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
            padded = np.full(-(-len(ranked) // width) * width, np.uint64(2**64 - 1))
            padded[:len(ranked)] = ranked
            rows = padded.reshape(-1, width)
            ahead = np.minimum.accumulate(rows, axis=1).ravel()
            behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
            n = len(b) - self.depth + 1
            pivot = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & low).astype(np.int64)
            first = np.concatenate([[0], np.flatnonzero(np.diff(pivot)) + 1])
            last = np.append(first[1:] - 1, n - 1)
            yield first + begin, last + begin, pivot[first] + begin, hashes[pivot[first]].view(np.int64)


def _batches(rows: Iterator[tuple], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.binary(), *[pa.int64()] * 5, pa.bool_()]
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], _NAMES)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], _NAMES)


def repeated_spans(docs: DataFrame, depth: int = 400) -> DataFrame:
    """Columns k1, k2 (see tables.row_key), first and last: every window of `depth` bytes that
    starts from first to last in that document also starts somewhere else."""
    texts = docs.where(F.octet_length("text") >= depth).select(*row_key(), F.col("text").cast("binary").alias("data"))

    def by_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        pivots = Pivots(depth)

        def rows():
            for batch in batches:
                for k1, k2, data in zip(*(batch.column(i) for i in range(3))):
                    k1, k2, data = k1.as_py(), k2.as_py(), data.as_py()
                    for run in pivots.runs(data):
                        for first, last, pivot, core in zip(*(x.tolist() for x in run)):
                            yield core, xxh3_128_digest(data[first:last + depth]), k1, k2, first, last, pivot, True
        return _batches(rows())

    def finer(block: int):
        """Splits suffix runs into blocks of that many, in step with their pivots."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from xxhash import xxh3_64_intdigest, xxh3_128_digest

            def rows():
                for batch in batches:
                    for k1, k2, data, runs in zip(*(batch.column(i) for i in range(4))):
                        k1, k2, data = k1.as_py(), k2.as_py(), data.as_py()
                        for r in runs.as_py():
                            pivot = r["pivot"]
                            for step in range((pivot - r["last"]) // block, (pivot - r["first"]) // block + 1):
                                left, right = pivot - step * block - block + 1, pivot - step * block
                                first, last = max(left, r["first"]), min(right, r["last"])
                                core = xxh3_64_intdigest(data[right:left + depth])
                                yield core - (1 << 63), xxh3_128_digest(data[first:last + depth]), k1, k2, first, last, pivot, r["alone"]
            return _batches(rows())
        return run

    def settle(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The spans that are repeated as a whole, and one row of each whole that may be so in part."""
        wholes = suffixes.groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("core", "k1", "k2", "first", "last", "pivot", "alone")).alias("r"))
        spans = suffixes.where("alone").join(wholes.where("n > 1").select("whole"), "whole", "left_semi").select("k1", "k2", "first", "last")
        left = wholes.select("r.*", "n").withColumn("alone", F.col("alone") & (F.col("n") == 1))
        open_ = left.groupBy("core").agg(F.count("*").alias("wholes"), F.max("alone").alias("any")).where("wholes > 1 and any")
        return spans, left.join(open_.select("core"), "core", "left_semi")

    def with_text(left: DataFrame) -> DataFrame:
        runs = left.groupBy("k1", "k2").agg(F.collect_list(F.struct("first", "last", "pivot", "alone")).alias("runs")).checkpoint()
        keys = runs.select("k1", "k2")
        held = texts.join(F.broadcast(keys) if runs.count() <= BROADCAST_KEYS else keys, ["k1", "k2"], "left_semi")
        return held.join(runs, ["k1", "k2"])

    runs = texts.mapInArrow(by_pivot, SUFFIXES)
    shared = texts.mapInArrow(by_pivot, SUFFIXES).groupBy("core").count().where("count > 1").select("core")
    spans, left = settle(runs.join(shared, "core", "left_semi").checkpoint())
    for block in (BLOCK, 1):
        more, left = settle(with_text(left).mapInArrow(finer(block), SUFFIXES).checkpoint())
        spans = spans.unionByName(more)
    return spans


def remove_repeated_passages(docs: DataFrame, depth: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) of every row of `docs` (doc_id, text).

    Removed is each UTF-8 byte covered by a string of `depth` bytes that also starts anywhere
    else, in the same document or another; n_spans counts the gaps this leaves. All copies go,
    so rows that repeat both doc_id and text lose every text of `depth` bytes or more. Null texts
    are empty, shorter ones stay whole.
    """
    spans = repeated_spans(docs, depth).groupBy("k1", "k2").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    rows = docs.select(*row_key(), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, gaps, kept = [], [], []
            for data, spans in zip(batch.column(1), batch.column(2)):
                data, parts, end, gone, n = data.as_py(), [], 0, 0, 0
                for first, last in sorted((s["first"], s["last"] + depth) for s in spans.as_py() or ()):
                    if first > end or not n:
                        parts.append(data[end:first])
                        n += 1
                        gone += last - first
                    else:
                        gone += max(0, last - end)
                    end = max(end, last)
                removed.append(gone)
                gaps.append(n)
                kept.append(b"".join([*parts, data[end:]]))
            sizes = [len(k) + g for k, g in zip(kept, removed)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, gaps)), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans, ["k1", "k2"], "left").select("doc_id", "data", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
