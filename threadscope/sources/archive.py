"""The CSV comment archive: reading, typing and quarantine.

The archive arrives as CSV files with a header line and 15 positional text
fields. ``raw`` DataFrames carry those fields as strings under their file names
plus ``file_name`` and ``line_no`` (1 = first record after the header). Typing
is one projection of built-in expressions, so Catalyst fuses it with whatever
report reads the typed rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.functions import parse
from threadscope.functions.timeparts import utc_day
from threadscope.sources import outputs

# The 15 fields of an archive record, in file order (the misspelling of the
# parent name field is the producer's and is kept on the wire).
RAW_FIELDS = [
    "approveDate", "articleId", "articleWordCount", "commentID", "commentType",
    "createDate", "depth", "editorsSelection", "inReplyTo", "parentUserDispalyName",
    "recommendations", "sectionName", "userDisplayName", "userID", "userLocation",
]

# Fields that must be strict 32-bit integers for a record to be typed, in the
# order in which a reject names the first offender.
STRICT_FIELDS = ["approveDate", "articleWordCount", "commentID", "createDate", "depth",
                 "inReplyTo"]

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])

TYPED_COLUMNS = [
    "approved_at", "article_id", "article_word_count", "comment_id", "comment_type",
    "created_at", "depth", "editors_selection", "in_reply_to", "parent_user_name",
    "recommendations", "section_name", "user_name", "user_id", "user_location",
]

TYPED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("approved_at", T.TimestampType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("article_word_count", T.IntegerType()),
    T.StructField("comment_id", T.LongType()),
    T.StructField("comment_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("editors_selection", T.BooleanType()),
    T.StructField("in_reply_to", T.LongType()),
    T.StructField("parent_user_name", T.StringType()),
    T.StructField("recommendations", T.LongType()),
    T.StructField("section_name", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_location", T.StringType()),
])


# The stored comment table: accepted and rejected records, partitioned by the last two columns.
STORED_SCHEMA = T.StructType([
    *TYPED_SCHEMA, T.StructField("reason", T.StringType()), T.StructField("raw_line", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("created_date", T.DateType()),
])


def reject_reason() -> Column:
    """Why a raw record cannot be typed, or NULL when it can.

    'short' when any field is missing; otherwise the first strict numeric
    field, in file order, that is not a strict 32-bit integer.
    """
    short = F.lit(False)
    for f in RAW_FIELDS:
        short = short | F.col(f).isNull()
    reason = F.when(short, F.lit("short"))
    for f in STRICT_FIELDS:
        reason = reason.when(~parse.is_strict_int(f), F.lit(f))
    return reason


def typed_projection() -> list[Column]:
    """Typed columns of an accepted raw record."""
    return [
        F.col("file_name"),
        F.col("line_no").cast("bigint").alias("line_no"),
        parse.epoch_seconds_to_ts(parse.strict_int("approveDate")).alias("approved_at"),
        F.col("articleId").alias("article_id"),
        parse.strict_int("articleWordCount").alias("article_word_count"),
        parse.strict_int("commentID").cast("bigint").alias("comment_id"),
        F.col("commentType").alias("comment_type"),
        parse.epoch_seconds_to_ts(parse.strict_int("createDate")).alias("created_at"),
        parse.strict_int("depth").alias("depth"),
        parse.flag("editorsSelection").alias("editors_selection"),
        parse.strict_int("inReplyTo").cast("bigint").alias("in_reply_to"),
        F.col("parentUserDispalyName").alias("parent_user_name"),
        parse.tolerant_count("recommendations").alias("recommendations"),
        F.col("sectionName").alias("section_name"),
        F.col("userDisplayName").alias("user_name"),
        parse.tolerant_count("userID").alias("user_id"),
        F.col("userLocation").alias("user_location"),
    ]


def accepted(raw: DataFrame) -> DataFrame:
    """Typed comments: one row per record that passes the strict checks.

    Likes and user ids that do not parse (or are -1) become NULL and the row
    stays; repeated and late records are kept as they are.
    """
    return raw.where(reject_reason().isNull()).select(*typed_projection())


def raw_line() -> Column:
    """The fields of a raw record joined by commas."""
    return F.concat_ws(",", *[F.coalesce(F.col(f), F.lit("")) for f in RAW_FIELDS])


def rejects(raw: DataFrame) -> DataFrame:
    """Quarantined records with the reason and the record re-joined as text."""
    return (raw.select("file_name", F.col("line_no").cast("bigint").alias("line_no"),
                       reject_reason().alias("reason"), raw_line().alias("raw_line"))
            .where(F.col("reason").isNotNull()))


def csv_options(header: bool = True, multi_line: bool = True) -> dict[str, object]:
    """Reader options for archive CSV files, in batches and streams.

    An empty field is an empty text; only a record that ends early has NULLs.
    """
    return {"header": header, "multiLine": multi_line, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
            "nullValue": "\u0000<null>\u0000", "emptyValue": "", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False, "enforceSchema": True}


def read_csv_files(spark: SparkSession, paths: str | list[str], multi_line: bool = True,
                   header: bool = True) -> DataFrame:
    """Read archive CSV files into the raw layout with ``file_name`` and ``line_no``.

    The schema is fixed (15 text fields, no inference). Quoted fields may hold
    commas, quotes and, with ``multi_line`` (the default, since display names
    carry newlines), line breaks; multi-line files are read one file per task.

    ``line_no`` is the record's position in its file. It is numbered without a
    global sort: each input split counts its records, a small per-file prefix
    sum over the split counts gives each split's first number, and records are
    numbered within their split.
    """
    df = spark.read.schema(RAW_SCHEMA).options(**csv_options(header, multi_line)).csv(paths)
    rid = F.monotonically_increasing_id()
    rows = df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.shiftright(rid, 33).alias("task"),
        F.col("*"),
        (rid.bitwiseAND(F.lit((1 << 33) - 1))).alias("pos"))
    splits = (rows.groupBy("file_path", "block_start", "task")
              .agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("file_path").orderBy("block_start", "task")
    splits = splits.withColumn(
        "before", F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)))
    numbered = rows.join(splits.drop("n"), ["file_path", "block_start", "task"])
    return numbered.select(
        "file_name",
        (F.col("before") + F.col("pos") - F.col("first_pos") + 1).cast("bigint").alias("line_no"),
        *RAW_FIELDS)


def csv_line() -> Column:
    """A raw record as CSV text, every field quoted."""
    quoted = []
    for i, f in enumerate(RAW_FIELDS):
        text = F.concat(F.lit('"'), F.replace(F.col(f), F.lit('"'), F.lit('""')), F.lit('"'))
        later = [F.col(g).isNotNull() for g in RAW_FIELDS[i + 1:]]
        quoted.append(F.coalesce(text, F.when(reduce(or_, later, F.lit(False)), F.lit('""'))))
    return F.concat_ws(",", *quoted)


def write_csv_files(raw: DataFrame, path: str) -> None:
    """Write raw records as CSV without a header into a new folder of part files.

    Every field is quoted. A record that ends early stays short: its missing last fields are
    not written, so reading it back gives NULLs there and not empty texts. A field missing
    before a later one is written as an empty text, as CSV cannot leave it out.
    """
    raw.select(csv_line().alias("value")).write.mode("errorifexists").text(path)


class ArchiveRejected(ValueError):
    """Raised by a strict load when some records cannot be typed."""


def records(raw: DataFrame, *source: Column | str) -> DataFrame:
    """Every raw record once: the ``source`` columns, the typed columns and its outcome.

    ``outcome`` is 'accepted' or 'rejected'; rejected records carry the ``reason`` and their
    text (``raw_line``), and typed values only where these could be read.
    """
    reason = reject_reason()
    return raw.select(*source, *typed_projection()[2:], reason.alias("reason"),
                      F.when(reason.isNotNull(), raw_line()).alias("raw_line"),
                      F.when(reason.isNull(), "accepted").otherwise("rejected").alias("outcome"))


def write_version(rows: DataFrame, table_path: str) -> str:
    """Write records (see :func:`records`) as a new version of the comment table; returns its name.

    Rows are gathered by outcome and day before the write, so that a day has few files; Spark
    splits the days that are larger than its advisory partition size.
    """
    folder = outputs.new_version(table_path)
    (rows.withColumn("created_date", F.when(F.col("outcome") == "accepted", utc_day("created_at")))
     .hint("rebalance", "outcome", "created_date")
     .write.mode("errorifexists").partitionBy("outcome", "created_date").parquet(folder))
    return folder.rsplit("/", 1)[-1]


def ingest(spark: SparkSession, raw: DataFrame, table_path: str, on_error: str = "quarantine") -> str:
    """Type an archive and write the comment table, its quarantined records included.

    The archive is read once: accepted and rejected records are two partitions of one table
    (``read_typed``, ``read_quarantine``). Each run writes a new version (``outputs.new_version``)
    and readers take the newest, so rerunning on the same files gives the same table without
    deleting anything. Accepted records are partitioned by UTC creation date, so that the
    time-windowed reports prune whole days. With ``on_error="fail"`` a load that finds any
    untypeable record writes nothing and raises instead, as a strict loader would.
    Returns the version name.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    if on_error == "fail":
        first = rejects(raw).select("file_name", "line_no", "reason").limit(1).collect()
        if first:
            bad = first[0]
            raise ArchiveRejected(
                f"{bad['file_name']} record {bad['line_no']} cannot be typed ({bad['reason']})")
    return write_version(records(raw, "file_name", F.col("line_no").cast("bigint").alias("line_no")), table_path)


def read_records(spark: SparkSession, table_path: str) -> DataFrame:
    """All records of the newest version written by :func:`ingest`, accepted or rejected."""
    return spark.read.schema(STORED_SCHEMA).parquet(outputs.latest_version(spark, table_path))


def read_typed(spark: SparkSession, table_path: str) -> DataFrame:
    """Accepted comments of the newest version written by :func:`ingest`, with ``created_date``."""
    return (read_records(spark, table_path).where("outcome = 'accepted'")
            .select("file_name", "line_no", *TYPED_COLUMNS, "created_date"))


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Rejected records of the newest version written by :func:`ingest`."""
    return (read_records(spark, table_path).where("outcome = 'rejected'")
            .select("file_name", "line_no", "reason", "raw_line"))
