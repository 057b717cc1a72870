"""Reading corpus tables, sampling labelled rows and keying document rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new name below the folder that all executors share: spark.checkpoint.dir, or the warehouse."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def written(rows: DataFrame) -> DataFrame:
    """`rows`, written to the shared folder and read again: a checkpoint that is compressed and read by column."""
    folder = shared_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


#: Rows up to which a table of keys is sent to every task.
BROADCAST_KEYS = 500_000


def chosen_keys(keys: DataFrame) -> DataFrame:
    """`keys`, written, and sent to every task where they are few: texts joined with them then stay where they are."""
    keys = written(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def fold(key: str, folds: int) -> Column:
    """Fold of a row, 0 to folds - 1, from the CRC-32 of its key as text (null: empty text)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def row_key() -> list[Column]:
    """Two columns, k1 and k2, that tell document rows apart by doc_id and text.

    Both are never null and depend on the row's content alone, so a row keeps its key
    when a lost task runs again. Rows with the same doc_id and text share a key.
    """
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long")).alias("k1"),
            F.xxhash64("doc_id", "text").alias("k2")]


GRAIN = 1_000_000


def share_of_draws(wanted: int, size: int) -> int:
    """How many of GRAIN**2 equally likely draws choose about `wanted` of `size` rows."""
    return min(wanted * GRAIN**2 // max(size, 1), GRAIN**2)


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About per_class rows of each value of `label`, all rows of rarer values.

    Rows are chosen by two hashes of `key`, the second of which refines the first for classes of
    billions of rows, so a repeated run takes the same ones. Only the class sizes reach the driver.
    """
    return rows.where(_chosen_per_class(rows, label, key, per_class))


def sample_texts_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """The same rows as `sample_per_class`, written, for rows that hold texts and come from a join on `key`.

    Classes are counted on keys and labels alone. The keys of the sample, whose number does not
    grow with the table, then sort out most texts before these are moved to be joined.
    """
    narrow = written(rows.select(key, label))
    chosen = _chosen_per_class(narrow, label, key, per_class)
    keys = chosen_keys(narrow.where(chosen).select(F.col(key).alias("chosen_key")).distinct())
    return written(rows.where(chosen).join(keys, F.col(key).eqNullSafe(F.col("chosen_key")), "left_semi"))


def _chosen_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> Column:
    sizes = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chosen = F.lit(False)
    digit = lambda name: F.pmod(F.xxhash64(F.col(key), F.lit(name)), F.lit(GRAIN))
    draw = digit("sample") * GRAIN + digit("finer")
    for value, size in sizes.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < share_of_draws(per_class, size)))
    return chosen
