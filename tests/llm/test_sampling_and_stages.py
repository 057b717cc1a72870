"""Samples of very large classes, and single stages of the pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from threadscope.llm import tables, toxicity
from threadscope.llm.tables import GRAIN, sample_per_class, sample_texts_per_class, share_of_draws


def test_classes_of_any_size_give_their_sample(spark):
    for size in (1, 499, 500, 70_000, 10**7, 6 * 10**8, 10**10, 10**11):
        expected = share_of_draws(500, size) / GRAIN**2 * size
        assert abs(expected - min(size, 500)) < 1
    rows = spark.range(40_000).selectExpr("id", "if(id < 300, 'rare', 'common') AS label")
    counts = {r.label: r["count"] for r in sample_per_class(rows, "label", "id", 2000).groupBy("label").count().collect()}
    assert counts["rare"] == 300 and 1800 < counts["common"] < 2200


def test_language_stage_keeps_a_corpus_without_labels(spark):
    texts = ["the cat sat on the mat and looked at the dog"] * 3 + ["123 456", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert corpus_pipeline.in_known_language(spark, docs, "").count() == 5
    labelled = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], docs.schema)
    assert sorted(r.doc_id for r in corpus_pipeline.in_known_language(spark, labelled, "").collect()) == [0, 1, 2]


def test_texts_stay_in_place_when_few_documents_go(spark, scratch_dir):
    text = "the quick brown fox jumps over the lazy dog near the old stone bridge at noon"
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (3, f"so {text} today"), (4, "nothing of that"), (4, "nothing of that")], "doc_id long, text string")
    spark.createDataFrame([(1, text)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for stage, left in ((corpus_pipeline.without_benchmark_items, [4, 4]), (corpus_pipeline.one_of_each_group, [1, 4])):
            rows = stage(spark, docs, scratch_dir)
            assert sorted(r.doc_id for r in rows.collect()) == left
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_texts_outside_the_sample_are_left_out_before_a_join(spark, monkeypatch):
    # Made-up rows: repeated ids, ids with two labels, and texts or labels without a partner.
    texts = spark.range(3000).select((F.col("id") % 2900).alias("id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = spark.range(100, 3100).select((F.col("id") % 2950).alias("id"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    rows, plans, write = texts.join(labels.hint("merge"), "id"), [], tables.written
    monkeypatch.setattr(tables, "written", lambda r: plans.append(r._jdf.queryExecution().optimizedPlan().toString()) or write(r))
    got = sample_texts_per_class(rows, "label", "id", 200)
    assert sorted(got.collect()) == sorted(sample_per_class(rows, "label", "id", 200).collect()) and 300 < got.count() < 500
    assert plans[-1].index("Join Inner") < plans[-1].index("Join LeftSemi")
    no_join = spark.createDataFrame([(None, "a", 1), (1, None, 0), (1, "b", None)], "id long, text string, label int")
    assert set(sample_texts_per_class(no_join, "label", "id", 5).collect()) == {(None, "a", 1), (1, None, 0)}


def test_toxicity_model_reads_labelled_texts_once(spark, monkeypatch):
    # Made-up texts.
    folder, rows = tables.shared_folder(spark), [(i, f"made up {'vile' if i % 3 == 0 else 'kind'} words {i}", int(i % 3 == 0)) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, toxic int").write.parquet(folder)
    read, frame = [], type(spark.range(0))
    to_pandas = frame.toPandas
    monkeypatch.setattr(frame, "toPandas", lambda self: read.extend(self.inputFiles()) or to_pandas(self))
    toxicity.fit_toxicity_model(spark.read.parquet(folder), steps=2)
    assert read and not any(folder in path for path in read)
