"""Live text reports: one line per window, written when the window closes.

A topic partition may lag behind the others by hours, so each has its own
clock, the latest creation time among its messages. A window closes when the
slowest partition has passed its end, and a message that is late only in
comparison with other partitions always counts.

Each micro-batch adds its totals per hour or day to a stored table, from which
all horizons of a report are summed when their windows close. The batch ends
with one small file that holds the clocks, the names of the tables that are
still needed and the lines of the windows it closed. A batch without that
file is computed again; one that has it only writes text files that are missing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadscope.functions.timeparts import DAY_MS, HOUR_MS, origin_ms
from threadscope.operators import windows
from threadscope.plans import activity, articles, influence, reports
from threadscope.sources import outputs
from threadscope.streaming.influence import contributions_of_batch

MERGE_AFTER = 16     # stored tables of totals that are summed into one
LINE_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("horizon", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("line", T.StringType()),
])


@dataclass(frozen=True)
class LiveReport:
    """What a live report sums, over which windows, and how it writes them."""

    name: str
    totals: Callable[[DataFrame], DataFrame]        # of a batch: window_start, keys and sums per base window
    base_ms: int
    keys: Sequence[str]
    sums: Sequence[str]
    horizons: dict[str, tuple[int, int, int]]       # size, slide and offset of the windows in ms
    lines: Callable[[DataFrame, str], DataFrame]    # of window totals: horizon, window_start, line
    echo: bool = False                              # print each line to the console


def article_report() -> LiveReport:
    """The three most-commented articles of each hour, 24 hours and seven days."""
    return LiveReport(
        "articles", lambda batch: windows.tumbling(batch, "created_at", HOUR_MS, ["article_id"]), HOUR_MS, ["article_id"], ["n"],
        {h: (size, slide, 0) for h, (size, slide, _) in articles.HORIZONS.items()},
        lambda totals, horizon: reports.article_lines(articles.rank_articles(totals), horizon))


def slot_report() -> LiveReport:
    """Direct comments per time of day, over one, seven and thirty days."""
    return LiveReport("slots", activity.slot_counts, DAY_MS, ["slot"], ["n"],
                      {h: (days * DAY_MS, DAY_MS, 0) for h, days in activity.HORIZON_DAYS.items()}, reports.slot_lines)


def user_report(origin: str = "2018-01-01") -> LiveReport:
    """The ten most influential users per day, week and 28 days, from ``influence.contribution_rows``."""
    return LiveReport(
        "users", lambda batch: influence.daily_totals(contributions_of_batch(batch).where("user_id is not null")), DAY_MS,
        ["user_id"], ["likes", "replies"],
        {h: (days * DAY_MS, days * DAY_MS, origin_ms(origin) % (days * DAY_MS)) for h, days in influence.PERIOD_DAYS.items()},
        lambda totals, horizon: reports.user_lines(influence.rank_users(totals).withColumn("horizon", F.lit(horizon))), echo=True)


def _closed_lines(report: LiveReport, totals: DataFrame, after: int | None, until: int) -> list[list]:
    """Lines of the windows that end after ``after`` and no later than ``until``."""
    parts = []
    for horizon, (size, slide, offset) in report.horizons.items():
        end = F.col("window_start") + size
        recent = totals.where(F.col("window_start") < until)
        if after is not None:
            recent = recent.where(end > after)
        summed = windows.sliding_from_base(recent, report.base_ms, size, slide, report.keys, report.sums, offset)
        closed = summed.where((end <= until) & (end > after if after is not None else F.lit(True)))
        parts.append(report.lines(closed, horizon).select("horizon", "window_start", "line"))
    return sorted(list(row) for row in reduce(DataFrame.unionByName, parts).collect())


def _advance(report: LiveReport, batch: DataFrame, before: dict, path: str, partitions: Sequence[int]) -> dict:
    """State after a batch: clocks, closing time, tables of totals and new lines."""
    spark = batch.sparkSession
    clocks = dict(before["clocks"])
    for r in batch.groupBy("topic_partition").agg(F.max(F.unix_millis("created_at")).alias("latest")).collect():
        clocks[str(r.topic_partition)] = max(r.latest, clocks.get(str(r.topic_partition), r.latest))
    known = [clocks.get(str(p)) for p in partitions]
    closed = None if not known or None in known else min(known)
    fresh, tables = report.totals(batch), list(before["totals"])
    schema = fresh.schema
    if len(tables) >= MERGE_AFTER:
        fresh = spark.read.schema(schema).parquet(*tables).unionByName(fresh)
        if before["closed"] is not None:
            fresh = fresh.where(F.col("window_start") > before["closed"] - max(size for size, _, _ in report.horizons.values()))
        fresh, tables = fresh.groupBy("window_start", *report.keys).agg(*[F.sum(c).alias(c) for c in report.sums]), []
    tables.append(f"{path}/totals/{uuid.uuid4().hex}")
    fresh.write.parquet(tables[-1])
    moved = closed is not None and closed != before["closed"]
    lines = _closed_lines(report, spark.read.schema(schema).parquet(*tables), before["closed"], closed) if moved else []
    return {"clocks": clocks, "closed": closed, "totals": tables, "lines": lines}


def start_report_lines(stream: DataFrame, report: LiveReport, path: str, checkpoint_path: str, partitions: Sequence[int],
                       trigger: dict | None = None) -> StreamingQuery:
    """Write a line to ``path/lines/report=<name>/horizon=<h>`` for every window that closes.

    ``stream`` has topic_partition, created_at and what the report needs, each
    partition in offset order. ``partitions`` are those to wait for; one that
    has no message yet holds all windows open.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = lambda n: outputs.read_file(spark, f"{path}/batches/{n:09d}.json")
        batch, done = batch.persist(), state(batch_id)
        try:
            if done is None:
                before = state(batch_id - 1) if batch_id else json.dumps({"clocks": {}, "closed": None, "totals": []})
                if before is None:
                    raise FileNotFoundError(f"{path} has no state of batch {batch_id - 1}")
                done = json.dumps(_advance(report, batch, json.loads(before), path, partitions))
                outputs.put_file(spark, f"{path}/batches/{batch_id:09d}.json", done)
            else:
                batch.write.format("noop").mode("overwrite").save()     # stateful operators must commit again
        finally:
            batch.unpersist()
        for horizon in report.horizons:
            lines = [line for h, _, line in json.loads(done)["lines"] if h == horizon]
            new = lines and outputs.put_file(spark, f"{path}/lines/report={report.name}/horizon={horizon}/{batch_id:09d}.txt",
                                             "".join(f"{line}\n" for line in lines))
            if new and report.echo:
                print("\n".join(lines), flush=True)

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """report, horizon, window_start and line of every line written below ``paths``."""
    parts = [spark.read.schema("value string, report string, horizon string").text(f"{path}/lines")
             for path in paths if outputs.exists(spark, f"{path}/lines")]
    if not parts:
        return spark.createDataFrame([], LINE_SCHEMA)
    start = F.regexp_extract("value", r"^\(?(-?\d+)", 1).cast("long")
    return reduce(DataFrame.unionByName, parts).select("report", "horizon", start.alias("window_start"), F.col("value").alias("line"))
