"""Week-so-far and 28-days-so-far influence, kept up to date as archive records arrive.

Each portion of new records is taken in once. What it adds is summed per day
and user, and only the days it changes are written anew. The running sums of
those days and of the later days of their periods follow from the stored
daily totals. Replies to earlier comments are credited through two narrow
tables, of direct comments and of credited replies, so the records of earlier
portions are not read again.

Nothing is overwritten: every intake writes tables of its own, and one small
file that names the newest table of each day makes them current all at once.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.functions.scoring import exact_score
from threadscope.functions.timeparts import DAY_MS, floor_to, origin_ms
from threadscope.operators import credits
from threadscope.plans import influence
from threadscope.session import cut_lineage, scratch_path
from threadscope.sources import archive, outputs, tables

SCOPE, SEQ = ["file_name"], "line_no"
DAILY = "window_start long, user_id long, likes long, replies long"
RUNNING = ("window_start long, user_id long, week_likes long, week_replies long, week_score double, "
           "month_likes long, month_replies long, month_score double")


def _state(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number of intakes so far, their folders and the folder that is current for each day."""
    n = 0
    while outputs.exists(spark, f"{path}/intakes/{n + 1:06d}.json"):
        n += 1
    return n, json.loads(outputs.read_file(spark, f"{path}/intakes/{n:06d}.json")) if n else {"folders": [], "daily": {}, "running": {}}


def _days(spark: SparkSession, current: dict[str, str], table: str, schema: str, wanted=None) -> DataFrame:
    """Rows of the current tables of some days, or of all."""
    paths = [f"{folder}/{table}/day={day}" for day, folder in sorted(current.items()) if wanted is None or int(day) in wanted]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _earlier(new: DataFrame, folders: list[str], table: str, replies: DataFrame) -> DataFrame:
    """`new` with the stored rows of earlier intakes that some of `replies` answer."""
    if not folders:
        return new
    stored = new.sparkSession.read.schema(new.schema).parquet(*[f"{folder}/{table}" for folder in folders])
    asked = replies.select(*SCOPE, F.col("in_reply_to").alias("comment_id")).distinct()
    return new.unionByName(stored.join(asked, [*SCOPE, "comment_id"], "left_semi"))


def running_sums(daily: DataFrame, origin: str = "2018-01-01") -> DataFrame:
    """Sums from the start of the week and of the 28 days up to and including each day, with their scores."""
    columns = {}
    for name, days in (("week", 7), ("month", 28)):
        size = days * DAY_MS
        so_far = Window.partitionBy("user_id", floor_to(F.col("window_start"), size, origin_ms(origin) % size)).orderBy("window_start")
        likes, replies = F.sum("likes").over(so_far), F.sum("replies").over(so_far)
        columns |= {f"{name}_likes": likes, f"{name}_replies": replies, f"{name}_score": exact_score(likes, replies).cast("double")}
    return daily.select("window_start", "user_id", *[c.alias(name) for name, c in columns.items()])


def take_in(raw: DataFrame, path: str, origin: str = "2018-01-01") -> int:
    """Add a portion of raw archive records; returns the number of days whose totals changed.

    Portions continue the ``line_no`` order of their files. Records up to the
    last line taken in are left out, so repeating a portion changes nothing.
    """
    spark = raw.sparkSession
    n, state = _state(spark, path)
    folders = state["folders"]
    if folders:
        taken = spark.read.parquet(*[f"{folder}/taken" for folder in folders]).groupBy("file_name").agg(F.max("last").alias("last"))
        raw = raw.join(taken, "file_name", "left").where(F.col("last").isNull() | (F.col("line_no") > F.col("last"))).drop("last")
    valid = cut_lineage(influence.valid_rows(archive.accepted(raw), SCOPE, SEQ))
    roots = valid.where("depth = 1")
    first, second = valid.where("depth = 2"), valid.where("depth = 3")
    direct = cut_lineage(credits.direct_credits(_earlier(roots, folders, "roots", first).unionByName(first), SCOPE, SEQ))
    nested = credits.nested_credits(second, _earlier(direct, folders, "credited", second), SCOPE, SEQ)
    credited = direct.select("created_at", "credited_user_id").unionByName(nested.select("created_at", "credited_user_id"))
    added = cut_lineage(influence.daily_totals(influence.contributions(valid, credited)))
    changed = {r[0] for r in added.select("window_start").distinct().collect()}

    folder = f"{path}/data/{uuid.uuid4().hex}"
    raw.groupBy("file_name").agg(F.max("line_no").alias("last")).write.parquet(f"{folder}/taken")
    roots.write.parquet(f"{folder}/roots")
    direct.write.parquet(f"{folder}/credited")
    write = lambda rows, table: rows.withColumn("day", F.col("window_start")).repartition("day").write.partitionBy("day").parquet(f"{folder}/{table}")
    both = _days(spark, state["daily"], "daily", DAILY, changed).unionByName(added)
    write(both.groupBy("window_start", "user_id").agg(F.sum("likes").alias("likes"), F.sum("replies").alias("replies")), "daily")
    daily = state["daily"] | {str(day): folder for day in changed}

    period = lambda day: (day - origin_ms(origin)) // (28 * DAY_MS)
    first_changed = {}
    for day in changed:
        first_changed[period(day)] = min(day, first_changed.get(period(day), day))
    within = {int(day) for day in daily if period(int(day)) in first_changed}
    later = {day for day in within if day >= first_changed[period(day)]}
    sums = running_sums(_days(spark, daily, "daily", DAILY, within), origin)
    write(sums.where(F.col("window_start").isin(sorted(later))), "running")
    state = {"folders": [*folders, folder], "daily": daily, "running": state["running"] | {str(day): folder for day in later}}
    if not outputs.put_file(spark, f"{path}/intakes/{n + 1:06d}.json", json.dumps(state)):
        raise FileExistsError(f"another intake into {path} has finished meanwhile")
    return len(changed)


def read_running(spark: SparkSession, path: str) -> DataFrame:
    """The current running sums of every day and user."""
    return _days(spark, _state(spark, path)[1]["running"], "running", RUNNING)


def running_user_scores(spark: SparkSession, data_dir: str, portions: int = 3) -> DataFrame:
    """Running influence sums after the archive has been taken in, one range of lines after another."""
    path = scratch_path(spark, "running-scores")
    raw = tables.raw_archive(spark, data_dir)
    step = (raw.agg(F.max("line_no")).first()[0] or 0) // portions + 1
    for n in range(portions):
        take_in(raw.where(F.col("line_no").between(n * step, (n + 1) * step - 1)), path)
    return read_running(spark, path)
