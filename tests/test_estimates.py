"""Approximate and learned reports checked against exact answers and held-out labels."""

import pytest
from pyspark.sql import functions as F

from threadscope.functions.timeparts import utc_day
from threadscope.operators import credits
from threadscope.plans import approx, classifier, influence, reports
from threadscope.sources import tables


@pytest.mark.parametrize("method", ["exact", "sketch"])
def test_distinct_commenters_within_bounds(spark, medium_dir, method):
    typed = tables.typed_archive(spark, medium_dir)
    est = approx.distinct_commenters(typed, method)
    exact = (typed.where(F.col("user_id").isNotNull())
             .groupBy(utc_day("created_at").alias("day"), "article_id")
             .agg(F.count_distinct("user_id").alias("exact")))
    rows = est.join(exact, ["day", "article_id"]).collect()
    assert len(rows) == exact.count() == est.count()
    errs = [abs(r["commenters"] - r["exact"]) for r in rows]
    within5 = sum(e <= 0.05 * r["exact"] for e, r in zip(errs, rows))
    assert within5 >= 0.95 * len(rows)
    assert all(e <= max(2, 0.15 * r["exact"]) for e, r in zip(errs, rows))


def test_heavy_articles_bounds(spark, medium_dir):
    typed = tables.typed_archive(spark, medium_dir)
    got = {(r["day"], r["article_id"]): r["n"] for r in approx.heavy_articles(typed).collect()}
    per = (typed.groupBy(utc_day("created_at").alias("day"), "article_id").count()
           .withColumn("total", F.sum("count").over(__import__("pyspark.sql", fromlist=["Window"])
                                                    .Window.partitionBy("day"))).collect())
    for r in per:
        key = (r["day"], r["article_id"])
        if r["count"] >= 0.01 * r["total"]:
            assert abs(got[key] - r["count"]) <= 0.005 * r["total"]
        if r["count"] < 0.005 * r["total"]:
            assert key not in got


def auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + 1 + j) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_pick_classifier_held_out_auc(spark, medium_dir):
    typed = tables.typed_archive(spark, medium_dir)
    scores = classifier.pick_scores(typed)
    labelled = typed.select("file_name", "line_no", "article_id", "editors_selection")
    rows = scores.join(labelled, ["file_name", "line_no"]).collect()
    assert len(rows) == typed.where((F.col("depth") == 1) & F.col("recommendations").isNotNull()).count()
    assert all(0.0 <= r["p_pick"] <= 1.0 for r in rows)
    held = [(r["p_pick"], r["editors_selection"]) for r in rows if r["article_id"][-1:] in ("e", "f")]
    if sum(y for _, y in held) >= 5 and sum(not y for _, y in held) >= 5:
        assert auc(held) >= 0.75
    else:
        assert auc([(r["p_pick"], r["editors_selection"]) for r in rows]) >= 0.70


def test_delay_quantiles_close_to_exact_ranks(spark, medium_dir):
    typed = tables.typed_archive(spark, medium_dir)
    got = {r["day"]: r for r in influence.delay_quantiles(typed).collect()}
    valid = influence.valid_rows(typed)
    direct = credits.direct_credits(valid, ["file_name"], "line_no")
    delays = {}
    for r in direct.select(utc_day("created_at").alias("day"),
                           (F.unix_seconds("created_at") - F.unix_seconds("root_created_at")).alias("d")
                           ).collect():
        delays.setdefault(r["day"], []).append(r["d"])
    for day, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[day]["replies"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[day][col]
            lo = sum(1 for d in ds if d < v)
            hi = sum(1 for d in ds if d <= v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_user_lines_layout(spark):
    rows = [("1d", 1514764800000, 1, 2, 15.0), ("1d", 1514764800000, 2, 1, 10.4),
            ("7d", 1514764800000, 1, 9, 1.0e7), ("7d", 1514764800000, 2, 3, 7.699999999999999)]
    df = spark.createDataFrame(rows, "horizon string, window_start bigint, rank int, user_id bigint, "
                                     "score double")
    lines = {r["horizon"]: r["line"] for r in reports.user_lines(df).collect()}
    assert lines["1d"] == "1514764800000[{2=Score: 15.0}, {1=Score: 10.4}]"
    assert lines["7d"] == "1514764800000[{9=Score: 1.0E7}, {3=Score: 7.699999999999999}]"


def test_report_writers(spark, small_dir, scratch_dir):
    reports.write_slot_reports(spark, small_dir, f"{scratch_dir}/slots")
    written = spark.read.text(f"{scratch_dir}/slots")
    assert written.count() == reports.slot_report_lines(spark, small_dir).count()
    try:
        reports.write_slot_reports(spark, small_dir, f"{scratch_dir}/slots")
        raise AssertionError("writing over an existing activity report must fail")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)
