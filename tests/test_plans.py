"""Plan shapes that keep the reports scalable."""

from threadscope.plans import articles, influence
from threadscope.sources import feed, tables


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = executed_plan(articles.top_articles_24h(spark, small_dir))
    assert "WindowGroupLimit" in plan
    assert "Expand" not in plan


def test_payload_is_parsed_once(spark, small_dir):
    plan = executed_plan(feed.accepted(tables.raw_feed(spark, small_dir)))
    assert plan.count("parseJson") == 1


def test_scan_prunes_unused_message_columns(spark, small_dir):
    df = feed.accepted(tables.raw_feed(spark, small_dir)).select("comment_id")
    plan = executed_plan(df)
    assert "published_at" not in plan and "msg_key" not in plan


def test_influence_rows_are_typed_once(spark, small_dir):
    valid = influence.stable_valid_rows(spark, small_dir)
    plan = executed_plan(influence.top_users(valid, "7d"))
    assert "comment_archive" not in plan


def test_command_line_runs_a_report(spark, small_dir, scratch_dir):
    from threadscope.__main__ import REPORTS, main
    assert len(REPORTS) >= 70
    assert main(["run", "top_articles_7d", "--data", small_dir, "--out", f"{scratch_dir}/out"]) == 0
    from threadscope.sources import outputs
    written = outputs.read_latest(spark, f"{scratch_dir}/out")
    assert written.count() == articles.top_articles_7d(spark, small_dir).count()
