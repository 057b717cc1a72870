import numpy as np
import pytest
from pyspark.sql import functions as F

from threadscope.plans import moderation, network


def exact_influence(edges):
    """The linear system solved directly."""
    users = sorted({u for a, b, _ in edges for u in (a, b)})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    passed = np.zeros((n, n))
    for a, b, replies in edges:
        passed[at[b], at[a]] += replies
    given = passed.sum(0)
    passed = np.where(given > 0, passed / np.where(given > 0, given, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("edges", [
    [(1, 1, 3)],
    [(1, 2, 1), (2, 3, 1), (3, 1, 1), (4, 1, 2), (4, 4, 1), (1, 2, 5)],
    [(i, 0, 1 + i % 3) for i in range(1, 40)] + [(0, 7, 1), (7, 0, 1)],
])
def test_influence_equals_the_exact_solution(spark, edges):
    got = network.influence_scores(spark.createDataFrame(edges, "from_user_id long, to_user_id long, replies long"))
    assert {r.user_id: r.influence for r in got.collect()} == pytest.approx(exact_influence(edges), rel=1e-3)


def test_users_who_answer_themselves_need_few_steps(spark, monkeypatch):
    edges, written, cut = [(1, 1, 99), (1, 2, 1), (2, 1, 1)], [], network.cut_lineage
    monkeypatch.setattr(network, "cut_lineage", lambda df: written.append(df) or cut(df))
    got = network.influence_scores(spark.createDataFrame(edges, "from_user_id long, to_user_id long, replies long"))
    assert {r.user_id: r.influence for r in got.collect()} == pytest.approx(exact_influence(edges), rel=1e-3)
    assert len(written) <= 6


def test_no_replies_give_no_influence(spark):
    none = spark.createDataFrame([], "from_user_id long, to_user_id long, replies long")
    assert network.influence_scores(none).count() == 0


def test_long_and_overlapping_waits(spark):
    """A wait of years fills every hour once; copies of a comment count once."""
    hour = 3600
    rows = [(1, 0, 20_000 * hour), (1, 5 * hour, 30_001 * hour), (2, 10, 2 * hour), (2, 20, 2 * hour),
            (3, 7 * hour, 7 * hour), (4, 9 * hour + 1, 9 * hour + 2)]
    typed = spark.createDataFrame(rows, "comment_id long, c long, a long").select(
        "comment_id", F.timestamp_seconds("c").alias("created_at"), F.timestamp_seconds("a").alias("approved_at"))
    got = {r.h: (r.waiting, r.o) for r in moderation.backlog(typed).select(
        (F.unix_seconds("as_of") / hour).cast("int").alias("h"), "waiting", F.unix_seconds("oldest_created_at").alias("o")).collect()}
    assert got == {h: (2 if h == 1 else 1, 0 if h < 20_000 else 5 * hour) for h in range(30_001)}
