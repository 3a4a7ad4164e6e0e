"""Audience reach and attention at dashboard scale: approximate readers and quantiles, top articles.

Exact distinct counts need a shuffle keyed on every distinct value; these
reports use fixed-size sketches instead, accurate to a few percent, which
aggregate map-side like a sum.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.functions import day_of, month_start
from inkwell.operators.approx import approx_distinct, approx_quantiles, top_k_per_group
from inkwell.plans.reports import fact_of
from inkwell.plans.tables import Staged
from inkwell.sources.store import store_as

QUANTILES = (0.5, 0.9, 0.99)


def unique_readers_by_article(pageviews: DataFrame) -> DataFrame:
    """Per known article id: exact page views and estimated distinct readers."""
    return (pageviews.where(F.col("article_id").isNotNull())
            .groupBy("article_id").agg(
                F.count(F.lit(1)).alias("pageviews"),
                approx_distinct("reader_id").alias("approx_unique_readers")))


def daily_reach_by_section(pageviews: DataFrame, articles: DataFrame) -> DataFrame:
    """Per view date and section: exact page views and estimated distinct readers."""
    joined = pageviews.select("article_id", "reader_id", day_of("viewed_at").alias("view_date")) \
        .join(articles.select("article_id", "section"), "article_id", "inner")
    return joined.groupBy("view_date", "section").agg(
        F.count(F.lit(1)).alias("pageviews"), approx_distinct("reader_id").alias("approx_readers"))


def engaged_seconds_quantiles(pageviews: DataFrame, articles: DataFrame) -> DataFrame:
    """Per section: views with engaged seconds, and their approximate median, p90 and p99."""
    joined = (pageviews.where(F.col("engaged_seconds").isNotNull())
              .select("article_id", "engaged_seconds")
              .join(articles.select("article_id", "section"), "article_id", "inner"))
    q = joined.groupBy("section").agg(
        F.count(F.lit(1)).alias("views_counted"),
        approx_quantiles("engaged_seconds", QUANTILES).alias("q"))
    return q.select("section", "views_counted",
                    *[F.col("q")[i].cast("double").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])])


def top_articles(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed articles of each section (ties by lower article id)."""
    ranked = top_k_per_group(fact.select("section", "article_id", "headline", "pageviews",
                                         "avg_engaged_seconds"),
                             ["section"], [F.col("pageviews").desc(), F.col("article_id").asc()],
                             k, rank_col="article_rank", tiebreak="article_id")
    return ranked.select("section", F.col("article_rank").cast("int"), "article_id", "headline",
                         "pageviews", "avg_engaged_seconds")


def approx_unique_readers_by_article(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct readers per article over all page views."""
    return unique_readers_by_article(Staged.load(spark, root).pageviews)


def approx_daily_reach_by_section(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily distinct readers per section."""
    staged = Staged.load(spark, root)
    return daily_reach_by_section(staged.pageviews, staged.articles)


def approx_engaged_seconds_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of engaged seconds per view by section."""
    staged = Staged.load(spark, root)
    return engaged_seconds_quantiles(staged.pageviews, staged.articles)


def top_articles_by_section(spark: SparkSession, root: str) -> DataFrame:
    """Top ten articles of each section by page views, with attention per view."""
    return top_articles(fact_of(Staged.load(spark, root)))


CUBE_DIMENSIONS = ["view_month", "section", "device_type", "traffic_source"]


def numbered_cells(cells: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """``cells`` with a number ``cell`` that has a field of bits for each cube dimension, and the masks of these fields.

    Cells with the same value, NULL included, have the same bits in its field.
    """
    sizes, masks, used = cells.agg(*[F.count_distinct(name) for name in CUBE_DIMENSIONS]).first(), {}, 0
    number = F.lit(0).cast("bigint")
    for name, size in zip(CUBE_DIMENSIONS, sizes):
        in_order = Window.orderBy("value")  # over one row per value
        values = cells.select(F.col(name).alias("value")).distinct().select(
            "value", (F.row_number().over(in_order) - 1).cast("bigint").alias(f"{name}_number"))
        cells = cells.join(values, F.col(name).eqNullSafe(F.col("value"))).drop("value")
        number = number + F.shiftleft(f"{name}_number", used)
        width = size.bit_length()
        masks[name] = ((1 << width) - 1) << used
        used += width
    if used > 63:
        raise OverflowError(f"the values of {', '.join(CUBE_DIMENSIONS)} need {used} bits, more than a number has")
    return cells.withColumn("cell", number).drop(*[f"{name}_number" for name in CUBE_DIMENSIONS]), masks


def audience_cube_of(pageviews: DataFrame, articles: DataFrame) -> DataFrame:
    """Audience figures of known articles' views for every subset of four dimensions.

    ``grouped_by`` names the dimensions broken out, which tells a NULL value
    from a subtotal.  Readers and sessions are exact at every level.  Each one is
    reduced to the set of cells, the finest combinations, in which it occurs.
    Those with the same set are counted together, and only sets are broken out
    into subtotals, not views.
    """
    views = (pageviews.where(F.col("article_id").isNotNull()).withColumn("view_month", month_start("viewed_at"))
             .join(articles.select("article_id", "section"), "article_id"))
    cells, masks = numbered_cells(store_as(views.groupBy(*CUBE_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("pageviews"), F.sum("engaged_seconds").alias("engaged_seconds")), "audience_cells"))
    subsets = F.array(*[
        F.struct(F.lit(",".join(names)).alias("grouped_by"), F.lit(sum(masks[n] for n in names)).cast("bigint").alias("mask"))
        for size in range(len(masks) + 1) for names in combinations(masks, size)])
    own = cells.select("cell", *[F.col(name).alias(f"own_{name}") for name in CUBE_DIMENSIONS])
    numbered = views.join(own, reduce(and_, [F.col(n).eqNullSafe(F.col(f"own_{n}")) for n in CUBE_DIMENSIONS]))

    def distinct(column: str, name: str) -> DataFrame:
        sets = (numbered.where(F.col(column).isNotNull()).groupBy(column)
                .agg(F.sort_array(F.collect_set("cell")).alias("cells")).groupBy("cells").agg(F.count(F.lit(1)).alias("ids")))
        groups = F.flatten(F.transform(subsets, lambda subset: F.transform(
            F.array_distinct(F.transform("cells", lambda cell: cell.bitwiseAND(subset.mask))),
            lambda group: F.struct(subset.grouped_by.alias("grouped_by"), group.alias("group")))))
        return sets.select("ids", F.inline(groups)).groupBy("grouped_by", "group").agg(F.sum("ids").alias(name))

    totals = cells.select("*", F.inline(subsets)).groupBy("grouped_by", F.col("cell").bitwiseAND(F.col("mask")).alias("group")).agg(
        *[F.max(F.when(F.col("mask").bitwiseAND(F.lit(masks[n])) != 0, F.col(n))).alias(n) for n in CUBE_DIMENSIONS],
        F.sum("pageviews").alias("pageviews"), F.sum("engaged_seconds").alias("engaged_seconds"))
    counted = (totals.join(distinct("reader_id", "unique_readers"), ["grouped_by", "group"], "left")
               .join(distinct("session_id", "sessions"), ["grouped_by", "group"], "left"))
    return counted.select("grouped_by", *CUBE_DIMENSIONS, "pageviews", *[
        F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("unique_readers", "sessions")], "engaged_seconds")


def audience_cube(spark: SparkSession, root: str) -> DataFrame:
    """The audience by month, section, device and traffic source, with every subtotal."""
    staged = Staged.load(spark, root)
    return audience_cube_of(staged.pageviews, staged.articles)
