"""Editor's-pick classifier: which direct comments do editors pick?

A logistic regression over features of the comment's own columns, trained with
Spark ML (distributed gradient steps over the rows) on the training articles
and applied to every direct comment with known likes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.timeparts import hour_of_day
from threadscope.sources import tables

FEATURES = ["log_likes", "is_comment", "log_words", "night", "log_location"]


def held_out(article_id: Column) -> Column:
    """Rows of articles whose id ends in 'e' or 'f' are kept out of training."""
    return F.substring(article_id, -1, 1).isin("e", "f")


def features(typed: DataFrame) -> DataFrame:
    """Direct comments with known likes and their model features."""
    r = F.greatest(F.col("recommendations"), F.lit(0)).cast("double")
    return (typed.where((F.col("depth") == 1) & F.col("recommendations").isNotNull())
            .select("file_name", "line_no", "article_id",
                    F.col("editors_selection").cast("double").alias("label"),
                    F.log1p(r).alias("log_likes"),
                    (F.col("comment_type") == "comment").cast("double").alias("is_comment"),
                    F.log1p(F.greatest(F.col("article_word_count"), F.lit(0))).alias("log_words"),
                    (hour_of_day("created_at") < 6).cast("double").alias("night"),
                    F.log1p(F.length("user_location")).alias("log_location")))


def pick_scores(typed: DataFrame, max_iter: int = 50, reg: float = 0.01) -> DataFrame:
    """file_name, line_no, p_pick for every direct comment with known likes."""
    data = features(typed)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg, standardization=True),
    ]).fit(data.where(~held_out(F.col("article_id"))))
    scored = model.transform(data)
    return scored.select("file_name", "line_no",
                         vector_to_array("probability")[1].alias("p_pick"))


def editors_pick_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return pick_scores(tables.typed_archive(spark, data_dir))
