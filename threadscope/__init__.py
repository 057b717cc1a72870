"""threadscope: comment-stream analytics on Apache Spark.

Reports over threaded reader comments on news articles:

* most-discussed articles per hour, 24 hours and seven days,
* time-of-day activity histograms of direct comments,
* user influence rankings from likes and replies received,

plus the ingestion, quality checks, text reports and continuous (Structured
Streaming) forms of the same reports. Every report is a ``DataFrame ->
DataFrame`` function; the ``plans`` modules also expose ``(spark, data_dir)``
entry points that read the raw tables from a folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
