"""A corpus from raw documents to training sequences, in stages that are written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.decontamination import find_leaks
from threadscope.llm.language import UNKNOWN, fit_language_model, identify
from threadscope.llm.line_dedup import dedup_lines
from threadscope.llm.packing import pack
from threadscope.llm.similar_documents import similar_documents
from threadscope.llm.tables import chosen_keys, row_key, shared_folder, table, written


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters or far from every language go.

    Without any labelled text no language can be learnt, and all documents stay.
    """
    model = fit_language_model(docs)
    if model.languages == [UNKNOWN]:
        return docs
    return docs.where(~identify(model)["rejected"])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has; those of which nothing is left go."""
    left = dedup_lines(docs).where((F.col("n_deleted") == 0) | (F.trim("text") != ""))
    size = F.when(F.col("n_deleted") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every group of similar ones, once.

    Rows are told apart by doc_id and text, so different texts may share a doc_id or have none.
    """
    key = ["_k1", "_k2"]
    rows = docs.withColumns(dict(zip(key, row_key())))
    groups = similar_documents(rows.select(F.col("_k2").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("_k2")).agg(
        F.min("component_id").alias("component"))
    members = written(rows.groupBy(*key, F.col("doc_id").isNull().alias("unnamed")).agg(F.count("*").alias("n")).join(groups, "_k2"))
    order = F.struct("unnamed", *key)
    first = members.groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("size")).where("size > 1")
    others = chosen_keys(members.join(first, "component").where(order != F.col("first")).select(key))
    repeated = chosen_keys(members.where("n > 1").select(key))
    left = rows.join(others, key, "left_anti")
    return left.join(repeated, key, "left_anti").unionByName(left.join(repeated, key, "left_semi").dropDuplicates(key)).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = docs.withColumn("_key", row_key()[1])
    leaks = find_leaks(rows.select(F.col("_key").alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    return rows.join(chosen_keys(leaks.select(F.col("doc_id").alias("_key")).distinct()), "_key", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of the remaining documents."""
    return pack(docs)


STAGES = [
    ("language", in_known_language),
    ("repeated lines", without_repeated_lines),
    ("similar documents", one_of_each_group),
    ("benchmark items", without_benchmark_items),
    ("sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each result is written to a new folder below
    spark.checkpoint.dir, or the warehouse where that is not set, and read by the next stage."""
    folder = shared_folder(spark)
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
