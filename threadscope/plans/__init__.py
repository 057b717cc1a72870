"""Reports: DataFrame-level functions plus ``(spark, data_dir)`` entry points, with reference SQL in ``sql/``."""
