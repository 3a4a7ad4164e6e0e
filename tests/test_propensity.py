
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from inkwell.plans import propensity
from inkwell.plans.tables import Staged
from inkwell.sources import read_raw
from tests.hand_case import hand_tables


def auc(scored, labels, key, score):
    joined = scored.join(labels, key).select(F.col(score).alias("s"), F.col("label").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label",
                                         metricName="areaUnderROC").evaluate(joined)


def test_paywall_scores_hold_out_only_and_rank_well(spark, sf01):
    scores = propensity.paywall_conversion_propensity(spark, sf01)
    raw = read_raw(spark, sf01, "raw_paywall_events")
    held = raw.where(F.col("paywall_event_id") % 5 == 0)
    assert scores.count() == held.count()
    assert scores.where((F.col("conversion_score") < 0) | (F.col("conversion_score") > 1)).count() == 0
    converted = F.coalesce(F.col("conversion_status").isin("converted", "trial_started"),
                           F.lit(False))
    labels = held.select("paywall_event_id", converted.cast("int").alias("label"))
    value = auc(scores, labels, "paywall_event_id", "conversion_score")
    assert value >= 0.65, value


def test_cancellation_risk_scores_open_subscriptions(spark, sf01):
    risk = propensity.subscription_cancellation_risk(spark, sf01)
    assert risk.count() > 0
    assert risk.where((F.col("cancellation_risk") < 0) | (F.col("cancellation_risk") > 1)).count() == 0
    subs = read_raw(spark, sf01, "raw_subscriptions")
    closed = subs.where((F.col("status") == "cancelled") | (F.col("ended_at") <= F.lit("2025-06-01")))
    assert risk.join(closed, "subscription_id", "left_semi").count() == 0


def test_cancellation_risk_learns_what_ended_after_the_cut_off(spark):
    # Made-up subscriptions: monthly ones begun in January ended in April, yearly ones go on.
    subs = spark.range(400).selectExpr(
        "id as subscription_id", "id as reader_id", "if(id % 2 = 0, 'monthly', 'yearly') as plan_name",
        "'x' as billing_period", "if(id % 2 = 0 and id < 200, 'cancelled', 'active') as status",
        "if(id < 200, date'2025-01-10', date'2025-05-10') as started_at",
        "if(id % 2 = 0 and id < 200, date'2025-04-20', null) as ended_at",
        "cast(5 as decimal(10,2)) as monthly_price_gbp")
    views = Staged.of(hand_tables(spark)).pageviews
    risk = {row.subscription_id: row for row in propensity.cancellation_risk(subs, views, "2025-06-01").collect()}
    assert set(risk) == {n for n in range(400) if n >= 200 or n % 2}
    assert min(risk[n].cancellation_risk for n in range(200, 400, 2)) > 0.5
    assert max(risk[n].cancellation_risk for n in range(201, 400, 2)) < 0.5


def test_newsletter_open_scores_beat_chance(spark, sf01):
    scores = propensity.newsletter_open_propensity(spark, sf01)
    raw = read_raw(spark, sf01, "raw_newsletter_sends").dropDuplicates(["send_id"])
    assert scores.count() == raw.count()
    held = raw.where(F.col("send_id") % 5 == 0)
    labels = held.select("send_id", F.col("opened_at").isNotNull().cast("int").alias("label"))
    assert auc(scores, labels, "send_id", "open_score") > 0.6
