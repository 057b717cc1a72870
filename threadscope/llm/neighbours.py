"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table maps a vector to a bucket by rounding its projections on random directions. A query
also visits neighbouring buckets, in the order of the estimated chance that they hold a near
vector, and the candidates of all tables are ranked by their exact distance. A query that meets too
few others in its buckets is compared with all vectors. Equal vectors are hashed and compared once,
however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.llm.tables import table


@dataclass
class HashTables:
    directions: np.ndarray  # tables x hashes x dimensions
    offsets: np.ndarray     # tables x hashes, 0 to 1
    width: float
    probes: int

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in units of the bucket width: vectors x tables x hashes."""
        return np.einsum("vd,thd->vth", vectors, self.directions) / self.width + self.offsets

    def probed(self, places: np.ndarray) -> Iterator[np.ndarray]:
        """Buckets of one table to visit, likeliest first: the vector's own, then perturbed ones.

        Moving a hash by one costs the squared distance to that edge of the bucket; sets of moves
        are taken in the order of their summed cost.
        """
        bucket, rest = np.floor(places).astype(np.int64), places - np.floor(places)
        yield bucket
        cost = np.concatenate([rest**2, (1 - rest) ** 2])
        order = np.argsort(cost)
        heap, left, n = [(cost[order[0]], (0,))], self.probes - 1, len(places)
        while heap and left > 0:
            total, moves = heappop(heap)
            last = moves[-1]
            if last + 1 < len(order):
                heappush(heap, (total - cost[order[last]] + cost[order[last + 1]], (*moves[:-1], last + 1)))
                heappush(heap, (total + cost[order[last + 1]], (*moves, last + 1)))
            which = order[list(moves)]
            if len(set(which % n)) == len(which):
                moved = bucket.copy()
                moved[which % n] += np.where(which < n, -1, 1)
                left -= 1
                yield moved


def usable(vector: Column) -> Column:
    """True for a vector that is not null, empty or zero and whose components are all finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(values: pa.Array, kind: str) -> np.ndarray:
    """Rows of a binary column of equally long vectors."""
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), -1).astype(float)


def fit_tables(points: np.ndarray, size: int, tables: int, probes: int, nearest: int, recall: float, seed: int) -> HashTables:
    """Hash tables for `size` vectors of which `points` is a sample.

    How far a vector's `nearest`-th neighbour among all vectors lies is carried on from the
    sample by its local dimension. The tables get as many hashes as leave a vector at that
    distance an estimated chance of `recall` to share a visited bucket.
    """
    rng = np.random.default_rng(seed)
    queries = points[rng.permutation(len(points))[:100]]
    far = np.sort(np.sqrt(((queries[:, None] - points[None]) ** 2).sum(axis=2)), axis=1)[:, 1:21]
    if far.shape[1]:
        far = np.maximum(far, 1e-9 * far.max() + 1e-300)
        slope = np.log(far[:, -1:] / far).mean(axis=1)
        share = (nearest / size) / (far.shape[1] / len(points))
        near = far[:, -1] * np.exp(slope * np.log(min(1.0, share)))
    else:
        near = np.ones(len(queries))
    width = 2 * float(np.median(near))
    shifts = rng.normal(size=queries.shape)
    shifted = queries + shifts / np.linalg.norm(shifts, axis=1, keepdims=True) * near[:, None]
    directions, offsets = rng.normal(size=(tables, 32, points.shape[1])), rng.random((tables, 32))

    def made(hashes: int) -> HashTables:
        return HashTables(directions[:, :hashes], offsets[:, :hashes], width, probes)

    def found(hashes: int) -> float:
        index = made(hashes)
        here, there = index.places(queries), np.floor(index.places(shifted)).astype(np.int64)
        return np.mean([any((bucket == there[q, t]).all() for t in range(tables) for bucket in index.probed(here[q, t]))
                        for q in range(len(queries))])

    low, high = 1, 32
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if found(middle) >= recall else (low, middle - 1)
    return made(low)


def _in_blocks(rows: DataFrame, per_block: int) -> DataFrame:
    """One row per table, bucket and block of about `per_block` vectors, however full a bucket is."""
    counts = rows.groupBy("hashed", "bucket").agg(F.ceil(F.count("*") / per_block).alias("blocks"))
    return rows.join(counts, ["hashed", "bucket"]).groupBy(
        "hashed", "bucket", F.expr("pmod(xxhash64(id), blocks)").alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("rows")).select(
        "hashed", "bucket", F.col("rows.id").alias("ids"), F.col("rows.vector").alias("vectors"))


def _dealt(rows: DataFrame, size: int, per_block: int) -> DataFrame:
    """Columns ids and vectors: all `size` rows (id, vector) in blocks of about `per_block`."""
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(-(-size // per_block))).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("rows")).select(F.col("rows.id").alias("ids"), F.col("rows.vector").alias("vectors"))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10, tables: int = 16, probes: int = 64,
                    recall: float = 0.93, sample: int = 4000, seed: int = 17) -> DataFrame:
    """The k nearest other rows by Euclidean distance of each row for which `queries` holds.

    `vectors` has vec_id and embedding, an array of floats or doubles. Returns query_id, rank
    (from 1), vec_id and score, the distance in double precision; ties go to the smaller vec_id.
    A query has fewer than k rows only if there are fewer others. Every row is indexed; width and number of hashes are fitted on about `sample` vectors.
    Rows without vec_id, and vectors that are null, empty, zero, not finite or of another length
    than most, take no part. Rows that repeat both vec_id and embedding count once.
    """
    spark = vectors.sparkSession
    kind = "<f8" if "double" in vectors.schema["embedding"].dataType.simpleString() else "<f4"
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", queries.alias("asked"))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if common is None:
        return empty

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, common.n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in numbers], pa.binary()), batch.column(2)],
                                             ["vec_id", "vector", "asked"])

    packed = rows.where(F.size("embedding") == common.n).mapInArrow(pack, "vec_id long, vector binary, asked boolean").distinct()
    order = Window.partitionBy("vector").orderBy("vec_id")
    first = packed.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    classes = first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members")).select(
        F.col("members")[0].alias("id"), "vector", "members").checkpoint()
    asked = packed.where("asked").select("vec_id", "vector").join(classes.select("id", "vector"), "vector").select("vec_id", "id")
    size = classes.count()
    grain = 1_000_000
    some = classes.where(F.pmod(F.xxhash64("id"), F.lit(grain)) < int(grain * min(1.0, sample / size)) + 1).select("vector")
    points = [bytes(r.vector) for r in some.collect()] or [bytes(classes.first().vector)]
    index = fit_tables(np.stack([np.frombuffer(p, kind).astype(float) for p in sorted(points)]), size, tables, probes, k, recall, seed)

    def hashed(probing: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mix = np.random.default_rng(seed).integers(1, 1 << 62, index.offsets.shape[1]) | 1
            for batch in batches:
                for at in range(0, len(batch), 64 if probing else 1024):
                    part = batch.slice(at, 64 if probing else 1024)
                    places = index.places(_matrix(part.column(1), kind))
                    if probing:
                        buckets = [np.stack(list(index.probed(places[v, t]))) for v in range(len(part)) for t in range(tables)]
                        sizes = np.array([len(b) for b in buckets])
                        buckets = np.concatenate(buckets)
                    else:
                        buckets, sizes = np.floor(places).astype(np.int64).reshape(len(part) * tables, -1), 1
                    owner = np.repeat(np.repeat(np.arange(len(part)), tables), sizes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(np.tile(np.arange(tables, dtype=np.int32), len(part)), sizes)),
                         pa.array((buckets * mix).sum(axis=1)), part.column(0).take(pa.array(owner)), part.column(1).take(pa.array(owner))],
                        ["hashed", "bucket", "id", "vector"])
        return run

    schema = "hashed int, bucket long, id long, vector binary"
    stored = _in_blocks(classes.select("id", "vector").mapInArrow(hashed(False), schema), 256)
    wanted = classes.join(asked.select("id").distinct(), "id", "left_semi").select("id", "vector")
    visits = _in_blocks(wanted.mapInArrow(hashed(True), schema), 64)
    pairs = visits.select("hashed", "bucket", F.col("ids").alias("q"), F.col("vectors").alias("qv")).join(
        stored, ["hashed", "bucket"]).select("q", "qv", "ids", "vectors")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for i in range(len(batch)):
                q, qv, ids, held = (batch.column(c)[i].values for c in range(4))
                a, b = _matrix(qv, kind), _matrix(held, kind)
                far = np.sqrt(np.stack([((b - v) ** 2).sum(axis=1) for v in a]))
                keep = np.argpartition(far, k, axis=1)[:, :k + 1] if far.shape[1] > k + 1 else np.tile(np.arange(far.shape[1]), (len(a), 1))
                cut = np.take_along_axis(far, keep, 1).max(axis=1)
                row, col = np.nonzero(far <= cut[:, None])
                found.append(np.rec.fromarrays([q.to_numpy()[row], ids.to_numpy()[col], far[row, col]], names="query,id,score"))
            if found:
                best = pd.DataFrame(np.concatenate(found)).drop_duplicates(["query", "id"]).sort_values(["query", "score", "id"])
                yield pa.RecordBatch.from_pandas(best.groupby("query").head(k + 1), preserve_index=False)

    best = Window.partitionBy("query").orderBy("score", "id")
    closest = lambda pairs: pairs.mapInArrow(rank, "query long, id long, score double").groupBy("query", "id").agg(
        F.min("score").alias("score")).withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    near = closest(pairs).checkpoint()
    full = near.join(classes.select("id", F.size("members").alias("held")), "id").groupBy("query").agg(F.sum("held").alias("held")).where(
        F.col("held") > k).select(F.col("query").alias("id"))
    short = wanted.join(full, "id", "left_anti").checkpoint()
    n_short = short.count()
    if n_short:
        alone = _dealt(short, n_short, 64).select(F.col("ids").alias("q"), F.col("vectors").alias("qv"))
        near = near.join(short.select(F.col("id").alias("query")), "query", "left_anti").unionByName(
            closest(alone.crossJoin(_dealt(classes.select("id", "vector"), size, 256))))
    listed = near.join(classes.select("id", "members"), "id").select(
        "query", F.explode(F.transform("members", lambda m: F.struct(F.col("score"), m.alias("vec_id")))).alias("hit")).groupBy("query").agg(
        F.slice(F.sort_array(F.collect_list("hit")), 1, k + 1).alias("hits"))
    others = F.filter("hits", lambda h: h.vec_id != F.col("query_id"))
    return asked.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).join(listed, "query").select(
        "query_id", F.posexplode(F.slice(others, 1, k)).alias("n", "hit")).select(
        "query_id", (F.col("n") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
