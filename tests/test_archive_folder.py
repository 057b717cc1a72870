"""The continuous load of CSV files: each file once, whole, in any deliveries."""

from pathlib import Path

from threadscope.sources.archive import RAW_FIELDS
from threadscope.streaming.archive_folder import accepted_comments, rejected_records, start_folder_ingest
from threadscope.streaming.common import run_available


def record(comment_id, name="n", fields=15):
    """A made-up record as quoted CSV fields."""
    values = ["1514764900", "a1", "100", comment_id, "comment", "1514764800", "1", "True", "0", "", "3", "News", name, "7", "Rome"]
    return ",".join('"{}"'.format(v.replace('"', '""')) for v in values[:fields])


def test_new_files_are_loaded_once(spark, scratch_dir):
    folder = Path(scratch_dir, "csv")
    folder.mkdir()
    header = ",".join(RAW_FIELDS)
    names = [' a "b", c\n\nd\t', "", "é漢😀"]
    deliveries = [{"one.csv": [record("1", names[0]), record("2", fields=9)], "two.csv": [record("3", names[1])]},
                  {}, {"three.csv": [record("1", names[0]), record("x"), record("4", names[2])], "empty.csv": []}]
    counts = []
    for files in deliveries:
        for name, records in files.items():
            Path(folder, name).write_text("\n".join([header, *records]) + "\n", encoding="utf-8")
        run_available([start_folder_ingest(spark, str(folder), f"{scratch_dir}/comments", f"{scratch_dir}/checkpoint", max_files=1)])
        counts.append(accepted_comments(spark, f"{scratch_dir}/comments").count())
    assert counts == [2, 2, 4]
    got = sorted((r.comment_id, r.user_name) for r in accepted_comments(spark, f"{scratch_dir}/comments").collect())
    assert got == [(1, names[0]), (1, names[0]), (3, names[1]), (4, names[2])]
    bad = {(r.file_path.rsplit("/", 1)[1], r.reason) for r in rejected_records(spark, f"{scratch_dir}/comments").collect()}
    assert bad == {("one.csv", "short"), ("three.csv", "commentID")}
