"""Command line: run one report over a data folder and write it as a new output version.

    python -m threadscope list
    spark-submit --py-files threadscope.zip threadscope/__main__.py run top_articles_1h \\
        --data s3://bucket/comments --out s3://bucket/reports/top_articles_1h

The output is written to ``<out>/version=<time>-<id>``; nothing existing is
replaced or deleted.
"""

from __future__ import annotations

import argparse
import sys

from threadscope.plans import (activity, approx, articles, as_coded, classifier, corrections, forecast, influence,
                               ingest, moderation, network, picks, quality, reports, retention, running)
from threadscope.session import build_session
from threadscope.sources import outputs
from threadscope.streaming import live

REPORTS = {
    "archive_ingest": ingest.archive_ingest,
    "archive_rejects": ingest.archive_rejects,
    "feed_decode": ingest.feed_decode,
    "feed_rejects": ingest.feed_rejects,
    "archive_publish": ingest.archive_publish,
    "comment_latest_state": ingest.comment_latest_state,
    "duplicate_comment_ids": ingest.duplicate_comment_ids,
    "article_counts_hourly": articles.article_counts_hourly,
    "article_counts_24h": articles.article_counts_24h,
    "article_counts_7d": articles.article_counts_7d,
    "top_articles_1h": articles.top_articles_1h,
    "top_articles_24h": articles.top_articles_24h,
    "top_articles_7d": articles.top_articles_7d,
    "article_depth_profile": articles.article_depth_profile,
    "section_daily_activity": articles.section_daily_activity,
    "article_catalog_mismatch": articles.article_catalog_mismatch,
    "article_response_times": articles.article_response_times,
    "direct_comments_by_slot": activity.direct_comments_by_slot,
    "slot_histogram_1d": activity.slot_histogram_1d,
    "slot_histogram_7d": activity.slot_histogram_7d,
    "slot_histogram_30d": activity.slot_histogram_30d,
    "slot_histogram_1d_rome": activity.slot_histogram_1d_rome,
    "editors_pick_bonus": influence.editors_pick_bonus,
    "influence_rows": influence.influence_rows,
    "direct_reply_credits": influence.direct_reply_credits,
    "nested_reply_credits": influence.nested_reply_credits,
    "returning_authors": influence.returning_authors,
    "daily_user_likes": influence.daily_user_likes,
    "daily_user_replies": influence.daily_user_replies,
    "daily_user_scores": influence.daily_user_scores,
    "weekly_user_scores": influence.weekly_user_scores,
    "monthly_user_scores": influence.monthly_user_scores,
    "top_users_1d": influence.top_users_1d,
    "top_users_7d": influence.top_users_7d,
    "top_users_28d": influence.top_users_28d,
    "combined_user_rankings": influence.combined_user_rankings,
    "best_daily_score_entries": influence.best_daily_score_entries,
    "reply_delay_quantiles": influence.reply_delay_quantiles,
    "orphan_replies": influence.orphan_replies,
    "reply_network_daily": influence.reply_network_daily,
    "reply_network_influence": network.reply_network_influence,
    "article_discussion_forecast": forecast.article_discussion_forecast,
    "article_ranking_corrections": corrections.article_ranking_corrections,
    "author_retention": retention.author_retention,
    "moderation_backlog": moderation.moderation_backlog,
    "readers_picks": picks.readers_picks,
    "running_user_scores": running.running_user_scores,
    "thread_roots": quality.thread_roots,
    "thread_sizes": quality.thread_sizes,
    "late_row_audit": quality.late_row_audit,
    "late_row_audit_bounded": quality.late_row_audit_bounded,
    "late_message_audit": quality.late_message_audit,
    "article_report_lines": reports.article_report_lines,
    "slot_report_lines": reports.slot_report_lines,
    "user_report_lines": reports.user_report_lines,
    "approx_distinct_commenters": approx.approx_distinct_commenters,
    "approx_top_articles_daily": approx.approx_top_articles_daily,
    "editors_pick_classifier": classifier.editors_pick_classifier,
    "top_users_as_coded_1d": as_coded.top_users_as_coded_1d,
    "top_users_as_coded_7d": as_coded.top_users_as_coded_7d,
    "top_users_as_coded_28d": as_coded.top_users_as_coded_28d,
    "user_influence_as_coded_job": as_coded.user_influence_as_coded_job,
    "feed_stream_ingest": live.feed_stream_ingest,
    "stream_article_counts_hourly": live.stream_article_counts_hourly,
    "stream_top_articles_1h": live.stream_top_articles_1h,
    "stream_top_articles_24h": live.stream_top_articles_24h,
    "stream_top_articles_7d": live.stream_top_articles_7d,
    "article_ranking_job": live.article_ranking_job,
    "stream_slot_histogram_1d": live.stream_slot_histogram_1d,
    "stream_slot_histogram_7d": live.stream_slot_histogram_7d,
    "stream_slot_histogram_30d": live.stream_slot_histogram_30d,
    "slot_activity_job": live.slot_activity_job,
    "stream_reply_credits": live.stream_reply_credits,
    "stream_top_users_1d": live.stream_top_users_1d,
    "stream_top_users_7d": live.stream_top_users_7d,
    "stream_top_users_28d": live.stream_top_users_28d,
    "user_influence_job": live.user_influence_job,
    "stream_late_rows": live.stream_late_rows,
    "topic_clean_copy": live.topic_clean_copy,
    "live_report_lines": live.live_report_lines,
    "newcomer_alerts": live.newcomer_alerts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="threadscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write it")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("--data", required=True, help="folder with the comment tables")
    run.add_argument("--out", required=True, help="output folder; a new version is added below it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "orc"])
    run.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    spark = build_session(f"threadscope-{args.report}", master=args.master)
    folder = outputs.new_version(args.out)
    REPORTS[args.report](spark, args.data).write.mode("errorifexists").format(args.format).save(folder)
    print(folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
