"""Propensity scores: paywall conversion, subscription cancellation and newsletter opens.

Models are Spark ML pipelines (feature hashing, logistic regression) trained
with distributed gradient aggregation, so training scales with the cluster like
any aggregation and no list of distinct values reaches Spark's driver.  A fifth
of all rows is held out from training.  Every feature is what was known before
the outcome that it predicts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.plans.clock import REPORT_DAY, day_literal
from inkwell.plans.readers import CONVERTED_STATUSES, lifetime_rollup
from inkwell.plans.tables import Staged

HOLDOUT_MODULUS = 5
HASHED_FEATURES = 1 << 14
# Cancellation risk is the chance that a subscription ends within this many days.
RISK_DAYS = 90


def is_holdout(id_col: str) -> Column:
    """Rows whose id is divisible by 5 are held out from training."""
    return (F.col(id_col) % HOLDOUT_MODULUS) == 0


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit("(missing)"))


def classifier(categorical: list[str], numeric: list[str], label: str = "label",
               reg: float = 0.01) -> Pipeline:
    """Hashed categoricals and numeric columns into a logistic regression."""
    hasher = FeatureHasher(inputCols=categorical + numeric, outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg,
                               elasticNetParam=0.0, maxIter=25, standardization=True)
    return Pipeline(stages=[hasher, model])


def positive_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def _rate(numer: str, denom: str, prior: float = 1.0) -> Column:
    """Smoothed rate (numer + prior * 0.5) / (denom + prior), 0.5 when nothing is known."""
    return ((F.coalesce(F.col(numer), F.lit(0)) + F.lit(prior * 0.5))
            / (F.coalesce(F.col(denom), F.lit(0)) + F.lit(prior)))


# ---- paywall conversion -------------------------------------------------------------------

def paywall_features(paywall: DataFrame, articles: DataFrame) -> DataFrame:
    events = paywall.select(
        "paywall_event_id", "article_id", "event_type", "offer_name", "event_at",
        F.when(F.col("conversion_status").isin(CONVERTED_STATUSES), 1.0).otherwise(0.0)
        .alias("label"))
    attrs = articles.select("article_id", "section", "primary_channel", "is_premium",
                            "word_count")
    joined = events.join(attrs, "article_id", "left")
    return joined.select(
        "paywall_event_id", "article_id", "label",
        _text("event_type").alias("event_type"), _text("offer_name").alias("offer_name"),
        F.coalesce(F.hour("event_at").cast("string"), F.lit("(missing)")).alias("hour"),
        F.coalesce(F.dayofweek("event_at").cast("string"), F.lit("(missing)")).alias("weekday"),
        _text("section").alias("section"), _text("primary_channel").alias("primary_channel"),
        _text("is_premium").alias("is_premium"),
        F.log1p(F.greatest(F.coalesce(F.col("word_count"), F.lit(0)), F.lit(0)).cast("double"))
        .alias("log_words"))


def paywall_conversion_scores(paywall: DataFrame, articles: DataFrame) -> DataFrame:
    """Score held-out paywall events with a model trained on all other events."""
    data = paywall_features(paywall, articles)
    held = data.where(is_holdout("paywall_event_id"))
    model = classifier(["event_type", "offer_name", "hour", "weekday", "section", "primary_channel",
                        "is_premium"], ["log_words"]).fit(data.where(~is_holdout("paywall_event_id")))
    scored = model.transform(held)
    return scored.select("paywall_event_id",
                         positive_probability(scored).alias("conversion_score"))


# ---- subscription cancellation ------------------------------------------------------------

def open_subscriptions(subscriptions: DataFrame, pageviews: DataFrame, day: Column) -> DataFrame:
    """Subscriptions that had begun and not ended on ``day``, with what was known then.

    Readers' engagement counts views before that day alone.
    """
    begun = subscriptions.where((F.col("started_at") <= day) & (F.col("ended_at").isNull() | (F.col("ended_at") > day)))
    engagement = lifetime_rollup(pageviews.where(F.col("viewed_at") < day))
    price = F.col("monthly_price_gbp").cast("double")
    return begun.join(engagement, "reader_id", "left").select(
        "subscription_id", "reader_id", "status", "ended_at",
        _text("plan_name").alias("plan_name"), _text("billing_period").alias("billing_period"),
        F.coalesce(price, F.lit(0.0)).alias("price"), price.isNull().cast("double").alias("price_missing"),
        F.datediff(day, F.col("started_at")).cast("double").alias("tenure_days"),
        F.log1p(F.coalesce(F.col("views_n"), F.lit(0)).cast("double")).alias("log_views"),
        F.log1p(F.greatest(F.coalesce(F.col("views_seconds"), F.lit(0)), F.lit(0)).cast("double"))
        .alias("log_seconds"),
        F.coalesce(F.datediff(day, F.col("last_seen_date")), F.lit(999)).cast("double")
        .alias("days_since_seen"))


def cancellation_model(subscriptions: DataFrame, pageviews: DataFrame, as_of: dt.date | str | None) -> PipelineModel:
    """Learns which subscriptions open ``RISK_DAYS`` before ``as_of`` have ended since."""
    today = day_literal(as_of)
    # A cancelled subscription without an end date may have ended at any time, so it teaches nothing.
    past = open_subscriptions(subscriptions, pageviews, F.date_sub(today, RISK_DAYS)).where(
        ~is_holdout("subscription_id") & (F.col("ended_at").isNotNull() | ~F.col("status").eqNullSafe("cancelled")))
    ended = F.coalesce(F.col("ended_at") <= today, F.lit(False)).cast("double")
    return classifier(["plan_name", "billing_period"],
                      ["price", "price_missing", "tenure_days", "log_views", "log_seconds", "days_since_seen"]
                      ).fit(past.withColumn("label", ended))


def cancellation_risk(subscriptions: DataFrame, pageviews: DataFrame,
                      as_of: dt.date | str | None = REPORT_DAY) -> DataFrame:
    """The chance of ending within ``RISK_DAYS`` of every subscription open on ``as_of``."""
    now = open_subscriptions(subscriptions, pageviews, day_literal(as_of)).where(
        ~F.col("status").eqNullSafe("cancelled"))
    scored = cancellation_model(subscriptions, pageviews, as_of).transform(now)
    risk = positive_probability(scored)
    return scored.select(
        "subscription_id", "reader_id", "plan_name", "billing_period",
        F.col("tenure_days").cast("bigint").alias("tenure_days"),
        risk.alias("cancellation_risk"),
        F.when(risk >= 0.5, "high").when(risk >= 0.25, "medium").otherwise("low")
        .alias("risk_band"))


# ---- newsletter opens ---------------------------------------------------------------------

def newsletter_features(sends: DataFrame, readers: DataFrame, articles: DataFrame) -> DataFrame:
    unique_sends = sends.dropDuplicates(["send_id"])
    base = unique_sends.select(
        "send_id", "reader_id", "article_id", "newsletter_name", "sent_at", "send_status",
        F.col("opened_at").isNotNull().cast("double").alias("label"))
    with_article = base.join(articles.select("article_id", "section", "is_premium"),
                             "article_id", "left")
    with_reader = with_article.join(
        readers.select("reader_id", "acquisition_channel", "age_band", "marketing_opt_in"),
        "reader_id", "left")
    return with_reader.select(
        "send_id", "reader_id", "label", F.to_date("sent_at").alias("day"),
        _text("newsletter_name").alias("newsletter_name"),
        _text("send_status").alias("send_status"),
        F.coalesce(F.hour("sent_at").cast("string"), F.lit("(missing)")).alias("hour"),
        F.coalesce(F.dayofweek("sent_at").cast("string"), F.lit("(missing)")).alias("weekday"),
        _text("section").alias("section"), _text("is_premium").alias("is_premium"),
        _text("acquisition_channel").alias("acquisition_channel"),
        _text("age_band").alias("age_band"), _text("marketing_opt_in").alias("marketing_opt_in"))


def reader_history(sends: DataFrame) -> DataFrame:
    """Per reader and day, the sends and opens of all earlier days.

    Days are counted first, so the running sum of one reader has a row a day at most.
    """
    once = sends.where("reader_id is not null").dropDuplicates(["send_id"])
    sent = once.select("reader_id", F.to_date("sent_at").alias("day"), F.lit(1).alias("sends"), F.lit(0).alias("opens"))
    opened = once.select("reader_id", F.to_date("opened_at").alias("day"), F.lit(0).alias("sends"),
                         F.lit(1).alias("opens"))
    days = sent.unionByName(opened).where("day is not null").groupBy("reader_id", "day").agg(
        F.sum("sends").alias("sends"), F.sum("opens").alias("opens"))
    earlier = Window.partitionBy("reader_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("reader_id", "day", F.sum("sends").over(earlier).alias("sends_seen"),
                       F.sum("opens").over(earlier).alias("opens"))


def newsletter_open_scores(sends: DataFrame, readers: DataFrame,
                           articles: DataFrame) -> DataFrame:
    """The chance of being opened of every send.

    Features are the newsletter, the delivery outcome recorded at send time
    (a bounced send is almost never opened), send hour and weekday, the
    article's section and premium flag, reader attributes, and how many earlier
    sends the reader got and opened.
    """
    data = newsletter_features(sends, readers, articles).join(
        reader_history(sends), ["reader_id", "day"], "left").withColumn(
        "reader_open_rate", _rate("opens", "sends_seen", prior=4.0)).withColumn(
        "log_sends_seen", F.log1p(F.coalesce(F.col("sends_seen"), F.lit(0)).cast("double")))
    model = classifier(["newsletter_name", "send_status", "hour", "weekday", "section", "is_premium",
                        "acquisition_channel", "age_band", "marketing_opt_in"],
                       ["reader_open_rate", "log_sends_seen"]).fit(data.where(~is_holdout("send_id")))
    scored = model.transform(data)
    return scored.select("send_id", positive_probability(scored).alias("open_score"))


# ---- jobs ---------------------------------------------------------------------------------

def paywall_conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each held-out paywall event converts, learned from the other events."""
    staged = Staged.load(spark, root)
    return paywall_conversion_scores(staged.paywall, staged.articles)


def subscription_cancellation_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk that open subscriptions end within 90 days of the reporting day."""
    staged = Staged.load(spark, root)
    return cancellation_risk(staged.subscriptions, staged.pageviews)


def newsletter_open_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each newsletter send is opened."""
    staged = Staged.load(spark, root)
    return newsletter_open_scores(staged.sends, staged.readers, staged.articles)
