"""Erasing commenters from the stored comment table.

A comment belongs to an erased user if any accepted copy of it in the same file names that user,
so copies whose user id could not be read are found too. Comments themselves stay, without their
author, so that article and thread counts do not change. People are told apart by user id and
never by name: another user with the same display name keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.sources import archive, outputs

OWN_FIELDS = ("user_id", "user_name", "user_location")


class ErasureIncomplete(RuntimeError):
    """Raised when a rewritten comment table still holds users who were to be erased."""


def without_users(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored records (see ``archive.records``) without the users in ``requests`` (``user_id``).

    Comments of these users lose user id, name and location, and replies to them the name of
    the parent's author. Rejected records with an erased user id are left out; other rejected
    copies of, or replies to, an erased user's comment lose their text, since it holds the name.
    Null user ids in ``requests`` match nothing.

    The keys of erased comments are distinct, so neither join adds rows. All direct comments share
    the parent 0; adaptive execution splits that key on the side of the records.
    """
    asked = requests.select("user_id").distinct()
    erased = (records.where("outcome = 'accepted'").join(asked, "user_id", "left_semi")
              .select("file_name", "comment_id").distinct())
    own = erased.withColumn("_own", F.lit(True))
    replied = erased.select("file_name", F.col("comment_id").alias("in_reply_to"), F.lit(True).alias("_replied"))
    rejected = records.where("outcome = 'rejected'").join(asked, "user_id", "left_anti")
    kept = records.where("outcome = 'accepted'").unionByName(rejected)
    marked = kept.join(own, ["file_name", "comment_id"], "left").join(replied, ["file_name", "in_reply_to"], "left")
    blank = {c: F.when(F.col("_own").isNull(), F.col(c)) for c in OWN_FIELDS}
    blank["parent_user_name"] = F.when(F.col("_replied").isNull(), F.col("parent_user_name"))
    blank["raw_line"] = F.when(F.col("_own").isNull() & F.col("_replied").isNull(), F.col("raw_line"))
    return marked.select(*[blank[c].alias(c) if c in blank else F.col(c) for c in records.columns])


def erase_users(spark: SparkSession, table_path: str, requests: DataFrame) -> list[str]:
    """Rewrite the comment table at ``table_path`` without the users in ``requests``.

    The rewritten table is a new version that readers take from then on; it is checked to hold
    none of the users, in accepted or rejected records. Returns the folders of earlier versions:
    they still hold the users' data and have to be removed by whoever owns the storage, since
    this job deletes nothing. Erasing the same users again changes nothing more.
    """
    version = archive.write_version(without_users(archive.read_records(spark, table_path).drop("created_date"), requests), table_path)
    left = archive.read_records(spark, table_path).join(requests.select("user_id"), "user_id", "left_semi")
    if not left.isEmpty():
        raise ErasureIncomplete(f"{table_path}/{version} still holds users who were to be erased")
    return [folder for folder in outputs.versions(spark, table_path) if not folder.endswith(version)]
