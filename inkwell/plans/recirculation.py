"""Where readers go after each article within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from inkwell.plans.tables import Staged


def next_articles(pageviews: DataFrame) -> DataFrame:
    """How often each article led to each next one, or (NULL) ended the session, and that share of its views.

    A session's views are ordered by time, then id.  Re-sent views are one view.
    """
    views = (pageviews.select("session_id", "viewed_at", "pageview_id", "article_id")
             .where("session_id is not null and viewed_at is not null and article_id is not null").distinct())
    session = Window.partitionBy("session_id").orderBy("viewed_at", "pageview_id", "article_id")
    steps = (views.select("article_id", F.lead("article_id").over(session).alias("next_article_id"))
             .groupBy("article_id", "next_article_id").agg(F.count(F.lit(1)).alias("views")))
    return steps.withColumn("share_of_views", F.col("views") / F.sum("views").over(Window.partitionBy("article_id")))


def article_recirculation(spark: SparkSession, root: str) -> DataFrame:
    """On to which article, or away, readers go after each article."""
    return next_articles(Staged.load(spark, root).pageviews)
