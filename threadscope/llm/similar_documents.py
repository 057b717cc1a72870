"""Groups of similar documents by an exact join on the Jaccard similarity of word shingles.

A set is cut into small parts by the value of its shingles' hashes. Two sets that are similar enough
differ in so few shingles that some parts are the same in both, so only documents that meet in the
inverted list of a part are candidates. Texts that merely share single phrases hardly ever meet, since
a part holds shingles from anywhere in a text. A candidate's overlap is counted by a T-occurrence search: the short inverted lists of a query's shingles are merged, the long ones are
only probed for documents that can still reach the required overlap. Equal sets are searched once,
and documents already known to hang together are not compared again. Those that meet in a list are
first compared by small sketches, block by block where the list lies, so that only pairs which may
be similar become rows, however many documents share a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.components import components
from threadscope.llm.tables import table, written

#: Bits of the hash cells in which shingles are counted, and cells in one row of counts.
CELL_BITS, CELLS_PER_ROW = 20, 4096
#: Bits of a set's sketch, by which most unlike pairs are ruled out without their texts.
SKETCH_BITS = 4096
#: Words of 64 bits of the folded sketches that the documents of a list are compared by.
FOLDED_WORDS = 16
#: Documents in a block of an inverted list, about; any two blocks of a list are compared in one piece.
BLOCK = 4096
#: Ids up to which a list of documents is sent to every task; longer ones are joined by a shuffle.
BROADCAST_IDS = 2_000_000
_FACTORS = np.random.default_rng(23).integers(1, 1 << 62, 64).astype(np.uint64) | np.uint64(1)


class Shingles:
    """Sorted distinct 64-bit hashes of the word shingles of texts.

    Words are hashed each time they occur: that is faster than looking them up among those seen before.
    """

    def __init__(self, words: int):
        from xxhash import xxh3_64_intdigest

        self.words, self.hash = words, xxh3_64_intdigest

    def of(self, text: str | None) -> np.ndarray:
        """Words are runs of non-space characters with A-Z lower-cased; fewer than a shingle count as one."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(words) < self.words:
            return np.array([self.hash(b" ".join(words), 1)], np.uint64)
        hashes = np.fromiter(map(self.hash, words), np.uint64, len(words))
        size = len(words) - self.words + 1
        return np.unique(sum(hashes[i:i + size] * _FACTORS[i] for i in range(self.words)))


def required_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Smallest intersection of sets of sizes a and b with 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def t_occurrence(query: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sorted `sets` are at least `percent` similar to the sorted `query`."""
    sizes = np.array([len(s) for s in sets])
    need = required_overlap(len(query), sizes, percent)
    shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    begin, end = np.searchsorted(shingle, query), np.searchsorted(shingle, query, "right")
    length = end - begin
    probed = int(need.min() / (np.log2(max(length.max(), 2)) + 1)) if len(query) else 0
    by_length = np.argsort(length, kind="stable")
    short, long = by_length[:len(query) - probed], by_length[len(query) - probed:]
    steps = length[short]
    at = np.repeat(begin[short] - (np.cumsum(steps) - steps), steps) + np.arange(steps.sum())
    count = np.bincount(owner[at], minlength=len(sets))
    for i in np.flatnonzero(count >= need - len(long)):
        places = begin[long] + np.array([np.searchsorted(owner[begin[x]:end[x]], i) for x in long], int)
        inside = places < end[long]
        count[i] += (owner[places[inside]] == i).sum()
    return count >= need


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits, each the parity of the shingles that fall on it.

    A shingle that only one of two sets has changes one bit, so their sketches differ in no more
    bits than the sets in shingles.
    """
    counts = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _level(n: int) -> int:
    """Sets of n shingles are cut into 4 ** level parts, at most three shingles in one on average."""
    return next(level for level in range(33) if 3 * 4 ** level >= n)


def telling_parts(found: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Keys of parts of a sorted set of which every set at least `percent` similar has one too.

    A similar set differs in so few shingles, each of which changes one part, that among one part
    more than that an unchanged one must be. All sets take their parts in the same order: those with
    a rare shingle first, then larger ones. Sets are cut as finely as suits their own size and that of
    larger similar ones. Where a set has too few parts, it is also cut more finely; so is a similar
    one, unless it has enough parts itself and needs no finer ones to meet.
    """
    differing = (100 - percent) * len(found) // percent
    if differing >= len(found):
        return found
    rarity, keys = common[_cells(found)], {}
    for level in range(_level(len(found)), _level(len(found) * 100 // percent) + 1):
        enough = False
        while not enough and level not in keys:
            part = found >> np.uint64(64 - 2 * level) if level else np.zeros(len(found), np.uint64)
            begin = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            enough = len(begin) > differing
            key = np.add.reduceat(found, begin)
            if enough:
                order = np.lexsort((key, -np.diff(begin, append=len(found)), np.minimum.reduceat(rarity, begin)))
                key = key[order[:differing + 1]]
            keys[level] = key
            level += 1
    return np.unique(np.concatenate(list(keys.values())))


def _count_row(cells: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([cells]), pa.array([counts.tobytes()], pa.binary())], ["cells", "counts"])


def _counts(row: bytes) -> np.ndarray:
    """Counts of CELLS_PER_ROW cells, held in as few bytes as the largest needs."""
    return np.frombuffer(row, f"u{len(row) // CELLS_PER_ROW}")


def _common_cells(counts: DataFrame) -> np.ndarray:
    """How common the shingles of each hash cell are, as a power of two.

    `counts` has one row of every task for every CELLS_PER_ROW cells, and the rows are added up
    as they come in.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for cells, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[cells] = totals.get(cells, np.uint64(0)) + _counts(row.as_py()).astype(np.uint64)
        for cells, row in totals.items():
            yield _count_row(cells, row)

    total = np.zeros(((1 << CELL_BITS) // CELLS_PER_ROW, CELLS_PER_ROW))
    for r in counts.repartition("cells").mapInArrow(add_up, "cells long, counts binary").collect():
        total[r.cells] = _counts(r.counts)
    return np.log2(total.ravel() / max(total.mean(), 1) + 1).round().astype(np.uint8)


def near_rows(cell: np.ndarray, side: np.ndarray, component: np.ndarray, n: np.ndarray, sketches: np.ndarray,
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of the same cell, but of different sides and components, that may be similar by their sketches.

    Rows are sorted by cell. A negative side differs from every side.
    """
    first, second = [np.zeros(0, int)], [np.zeros(0, int)]
    at, step = np.arange(len(cell)), 0
    while len(at):
        step += 1
        at = at[:np.searchsorted(at, len(cell) - step)]
        at = at[cell[at] == cell[at + step]]
        a = at[(component[at] != component[at + step]) & ((side[at] != side[at + step]) | (side[at] < 0))]
        b = a + step
        a, b = (x[np.minimum(n[a], n[b]) * 100 >= np.maximum(n[a], n[b]) * percent] for x in (a, b))
        apart = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
        near = apart * (100 + percent) <= (n[a] + n[b]) * (100 - percent)
        first.append(a[near])
        second.append(b[near])
    return np.concatenate(first), np.concatenate(second)


def near_pairs(grouped: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that meet in a list of `grouped` (part, id, component) and may be similar.

    Only documents of different components are paired, and of lists with the same documents one is
    compared. A list is dealt in blocks, any two of which meet in one cell.
    """
    lists = grouped.groupBy("part").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("id")).alias("ids"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("more")).where("low < high")
    lists = lists.groupBy("size", "ids", "more").agg(F.min("part").alias("part")).select("part", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    folded = F.transform(F.slice("sketch", 1, FOLDED_WORDS), lambda word, i: reduce(
        Column.bitwiseXOR, [F.get("sketch", i + skip) for skip in range(FOLDED_WORDS, SKETCH_BITS // 64, FOLDED_WORDS)], word))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = grouped.join(lists, "part").select("part", "id", "component", block.alias("block"), F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cells = cells.select(F.xxhash64("part", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
                         F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")).alias("side"), "id", "component")
    rows = cells.join(described.select(F.col("doc_id").alias("id"), "n", folded.alias("sketch")), "id").select(
        "cell", "side", "id", "component", "n", "sketch")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares the rows of whole cells; those of the last one wait for the next batch."""
        waiting = None
        for batch in chain(batches, [None]):
            held = [b for b in (waiting, batch) if b is not None and len(b)]
            if not held:
                continue
            waiting = pa.concat_batches(held)
            cell, side, ids, component, n = (waiting.column(i).to_numpy() for i in range(5))
            end = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1]))
            sketches = waiting.column(5).flatten().to_numpy().view(np.uint64).reshape(-1, FOLDED_WORDS)
            a, b = near_rows(cell[:end], side, component, n, sketches, percent)
            swap = component[a] > component[b]
            yield pa.RecordBatch.from_arrays([pa.array(ids[np.where(swap, b, a)]), pa.array(ids[np.where(swap, a, b)])], ["a", "b"])
            waiting = waiting.slice(end)

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").distinct()


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (doc_id, text).

    component_id is the smallest doc_id reachable over links between documents whose sets of
    distinct shingles have a Jaccard similarity of at least `percent` %. A text with fewer words
    than a shingle is one shingle; null and wordless texts have none and are linked with nothing.
    Rows that repeat a doc_id count as one document for links; rows without doc_id get no
    component.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = rows.withColumn("key", F.xxhash64("doc_id", "text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and rows that count the shingles of all of them by hash cell."""
        from xxhash import xxh3_128_digest

        shingles, total = Shingles(words), np.zeros(1 << CELL_BITS, np.int64)
        fields = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("mark", pa.binary()),
                            ("sketch", pa.list_(pa.int64())), ("cells", pa.int64()), ("counts", pa.binary())])
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = [shingles.of(text.as_py()) for text in part.column(1)]
                cells, n = np.unique(_cells(np.concatenate(sets)), return_counts=True)
                total[cells] += n
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([sketch(s) for s in sets], pa.list_(pa.int64())), pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.binary())], schema=fields)
        total = total.astype(np.min_scalar_type(total.max()))
        for i, counts in enumerate(total.reshape(-1, CELLS_PER_ROW)):
            if counts.any():
                row = _count_row(i, counts)
                yield pa.RecordBatch.from_arrays([*(pa.nulls(1, f.type) for f in list(fields)[:5]), *row.columns], schema=fields)

    def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts of each text of which a similar one must share some."""
        shingles = Shingles(words)
        for batch in batches:
            for at in range(0, len(batch), 256):
                ids, sizes, keys = [], [], []
                for doc_id, text in zip(batch.column(0)[at:at + 256].to_pylist(), batch.column(1)[at:at + 256]):
                    found = shingles.of(text.as_py())
                    if len(found):
                        ids.append(doc_id)
                        sizes.append(len(found))
                        keys.append(telling_parts(found, common, percent))
                counts = [len(k) for k in keys]
                if counts:
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, counts)), pa.array(np.repeat(sizes, counts)),
                                                      pa.array(np.concatenate(keys).view(np.int64))], ["id", "n", "part"])

    found = written(keyed.mapInArrow(describe, "doc_id long, key long, n long, mark binary, sketch array<long>, cells long, counts binary"))
    described = found.where("cells is null").drop("cells", "counts")
    common = _common_cells(found.where("cells is not null").select("cells", "counts"))
    valid = described.where("n > 0 and doc_id is not null")
    classes = valid.groupBy("mark").agg(F.min("doc_id").alias("id"))
    copies = written(valid.select("mark", "doc_id", "key").join(classes, "mark").where("doc_id > id").select("doc_id", "key"))
    few_copies = copies.count() <= BROADCAST_IDS
    postings = keyed.where("doc_id is not null and text is not null").join(
        F.broadcast(copies) if few_copies else copies, ["doc_id", "key"], "left_anti").select("doc_id", "text").mapInArrow(
        parts_of, "id long, n long, part long")
    # Rows that repeat a document come one after the other in a list; the first of them is kept.
    in_order = Window.partitionBy("part").orderBy("id")
    listed = postings.select("*", F.first(F.struct("id", "n")).over(in_order).alias("head"),
                             F.lag("id").over(in_order).alias("before"), F.lead("id").over(in_order).alias("after"))
    shared = written(listed.where("before < id or (before is null and after is not null)").select(
        "part", "id", "n", F.col("head.id").alias("first"), F.col("head.n").alias("first_n")))

    def alike(a: str, b: str) -> Column:
        """Whether sets of these sizes can be similar."""
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are similar."""
        counted = lambda end: described.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}"))
        apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
        pairs = written(pairs.join(counted("a"), "a").join(counted("b"), "b").where(
            apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b"))
        few = pairs.count() <= BROADCAST_IDS
        sent = F.broadcast if few else lambda ids: ids

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shingles, last, held = Shingles(words), None, b""
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part, found = batch.slice(at, 256), []
                    for text in part.column(2):
                        if last is None or text != last:
                            last, held = text, shingles.of(text.as_py()).tobytes()
                        found.append(held)
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.binary())], ["a", "b", "held"])

        members = rows.join(sent(pairs), F.col("doc_id") == F.col("b")).select("a", "b", "text").mapInArrow(sets, "a long, b long, held binary").withColumnRenamed("held", "there")
        heads = rows.join(sent(pairs.select("a").distinct()), F.col("doc_id") == F.col("a")).select("a", F.col("a").alias("b"), "text").mapInArrow(
            sets, "a long, b long, held binary").select("a", F.col("held").alias("here"))
        both = members.join(heads, "a").select("a", "b", "here", "there")

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                a = batch.column(0).to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(a)) + 1).tolist(), len(a)] if len(a) else []
                keep = np.zeros(len(a), bool)
                for begin, end in zip(cuts, cuts[1:]):
                    for at in range(begin, end, 256):
                        there = [np.frombuffer(x.as_py(), np.uint64) for x in batch.column(3)[at:min(at + 256, end)]]
                        keep[at:at + len(there)] = t_occurrence(np.frombuffer(batch.column(2)[begin].as_py(), np.uint64), there, percent)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

        return written(both.mapInArrow(search, "a long, b long"))

    stars = shared.where((F.col("id") > F.col("first")) & alike("n", "first_n")).groupBy("id", "first").count()
    best = stars.groupBy("id").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("a"))
    links = linked(best.select("a", F.col("id").alias("b")))
    groups = components(links)
    grouped = shared.select("part", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = components(links.unionByName(linked(near_pairs(grouped, described, percent))))
    by_class = classes.select("mark", "id").join(groups, "id", "left").select("mark", F.coalesce("component", "id").alias("found"))
    return described.select("doc_id", "n", "mark").join(by_class, "mark", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents to which each document belongs."""
    return similar_documents(table(spark, folder, "documents"))
