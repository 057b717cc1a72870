"""Standing of users in the reply network: a reply from an influential user counts for more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.plans.influence import reply_network, stable_valid_rows
from threadscope.session import cut_lineage

DAMPING = 0.85


def influence_scores(edges: DataFrame, tolerance: float = 5e-4, hops: int = 4) -> DataFrame:
    """user_id, influence from edges from_user_id, to_user_id, replies (several rows per pair add up).

    Solves r = (1 - d) / N + d * (what r passes on along replies), where users who answer nobody
    pass theirs on to all users alike. As that share is the same for everyone, it only scales
    the result: x = 1 + d * (what x passes on along replies) is solved instead and divided by
    its sum. What users pass on to themselves comes back in every step; it is summed up at once,
    as a factor of 1 / (1 - own share), so users who answer mostly themselves need no more steps than others.
    x only grows from 1 on; once no user gains more than `tolerance` in `hops` steps,
    each is within that share of its final value. Every `hops` steps are one written table.
    """
    pairs = edges.groupBy("from_user_id", "to_user_id").agg(F.sum("replies").alias("replies"))
    given = pairs.groupBy("from_user_id").agg(F.sum("replies").alias("given"))
    shares = cut_lineage(pairs.join(given, "from_user_id").select(
        "from_user_id", "to_user_id", (DAMPING * F.col("replies") / F.col("given")).alias("share")))
    to_self = F.col("from_user_id") == F.col("to_user_id")
    ends = shares.select(F.explode(F.array("from_user_id", "to_user_id")).alias("user_id"), F.when(to_self, F.col("share")).alias("own"))
    users = cut_lineage(ends.groupBy("user_id").agg((1 / (1 - F.coalesce(F.max("own"), F.lit(0.0)))).alias("factor"))
                        .select("user_id", F.lit(1.0).alias("x"), "factor"))
    others = shares.where(~to_self)
    standing, gain = users.select("user_id", "x"), None
    while gain is None or gain > tolerance:
        after = standing
        for _ in range(hops):
            passed = others.join(after, F.col("from_user_id") == F.col("user_id")).select(
                F.col("to_user_id").alias("user_id"), (F.col("share") * F.col("x")).alias("x"), F.lit(None).cast("double").alias("factor"))
            after = users.unionByName(passed).groupBy("user_id").agg((F.sum("x") * F.max("factor")).alias("x"))
        after = cut_lineage(after)
        gain = after.join(standing.withColumnRenamed("x", "before"), "user_id").agg(
            F.max(F.col("x") - F.col("before"))).first()[0] or 0.0
        standing = after
    total = standing.agg(F.sum("x")).first()[0]
    return standing.select("user_id", (F.col("x") / F.lit(total)).alias("influence"))


def reply_network_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every user who replied or was credited with a reply; adds up to 1."""
    return influence_scores(reply_network(stable_valid_rows(spark, data_dir)))
