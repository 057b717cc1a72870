"""Erasing commenters: all traces in the comment table go, and every comment stays."""

from threadscope.plans.erasure import erase_users
from threadscope.sources import archive


def record(line_no, comment_id, user_id, name, parent=0, parent_name="", file_name="a.csv", approved="1514764900"):
    """A made-up archive record."""
    return (file_name, line_no, approved, "a1", "100", str(comment_id), "comment", "1514764800", "1", "True", str(parent), parent_name, "3",
            "News", name, user_id, "Rome")


RECORDS = [
    record(1, 10, "7", "Ann"),
    record(2, 10, "?", "Ann"),                                  # a copy whose user id is unreadable
    record(3, 11, "8", "Ann"),                                  # another person with the same name
    record(4, 12, "9", "Bo", parent=10, parent_name="Ann"),
    record(5, 13, "9", "Bo", parent=11, parent_name="Ann"),
    record(6, 14, "7", "Ann", parent=10, parent_name="Ann"),
    record(7, 15, "7", "Ann", approved="late"),                 # rejected, by an erased user
    record(8, 16, "9", "Bo", parent=10, parent_name="Ann", approved="late"),
    record(9, 17, "9", "Bo", approved="late"),
    record(1, 10, "9", "Bo", file_name="b.csv"),                # the same id in another file
    record(2, 18, "9", "Bo", parent=10, parent_name="Bo", file_name="b.csv"),
]


def test_all_traces_of_a_user_go(spark, scratch_dir):
    path = f"{scratch_dir}/comments"
    raw = spark.createDataFrame(RECORDS, ["file_name", "line_no", *archive.RAW_FIELDS])
    archive.ingest(spark, raw, path)
    before = archive.read_typed(spark, path).drop("user_id", "user_name", "user_location", "parent_user_name").collect()
    requests = spark.createDataFrame([(7,), (7,), (None,), (99,)], "user_id long")
    assert len(erase_users(spark, path, requests)) == 1
    typed = archive.read_typed(spark, path)
    assert sorted(typed.drop("user_id", "user_name", "user_location", "parent_user_name").collect()) == sorted(before)
    got = {(r.file_name, r.line_no): (r.user_id, r.user_name, r.user_location, r.parent_user_name) for r in typed.collect()}
    assert got == {
        ("a.csv", 1): (None, None, None, ""), ("a.csv", 2): (None, None, None, ""), ("a.csv", 3): (8, "Ann", "Rome", ""),
        ("a.csv", 4): (9, "Bo", "Rome", None), ("a.csv", 5): (9, "Bo", "Rome", "Ann"), ("a.csv", 6): (None, None, None, None),
        ("b.csv", 1): (9, "Bo", "Rome", ""), ("b.csv", 2): (9, "Bo", "Rome", "Bo")}
    rejected = {r.line_no: r.raw_line for r in archive.read_quarantine(spark, path).collect()}
    assert set(rejected) == {8, 9} and rejected[8] is None and "Bo" in rejected[9]
    assert len(erase_users(spark, path, requests)) == 2
    assert archive.read_typed(spark, path).exceptAll(typed).isEmpty() and archive.read_typed(spark, path).count() == 8


def test_an_empty_table_or_list_of_requests(spark, scratch_dir):
    schema = ", ".join(["file_name string", "line_no long", *(f"{f} string" for f in archive.RAW_FIELDS)])
    for rows, name in (([], "none"), (RECORDS, "all")):
        archive.ingest(spark, spark.createDataFrame(rows, schema), f"{scratch_dir}/{name}")
        erase_users(spark, f"{scratch_dir}/{name}", spark.createDataFrame([], "user_id long"))
    assert archive.read_typed(spark, f"{scratch_dir}/all").where("user_id = 7").count() == 2
