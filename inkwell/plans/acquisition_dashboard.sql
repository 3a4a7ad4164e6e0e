-- Acquisition dashboard by signup date and channel, as of 2025-06-01.
WITH funnel AS (
    WITH dim AS (
        WITH subs AS (
            SELECT reader_id, count(*) AS n,
                   count(*) FILTER (WHERE status = 'active') AS active_n,
                   sum(CAST(CAST(monthly_price_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS mrr,
                   min(started_at) AS first_subscription_date,
                   max(coalesce(ended_at, DATE '2025-06-01')) AS last_subscription_activity_date
            FROM raw_subscriptions GROUP BY reader_id
        ), views AS (
            SELECT reader_id, count(*) AS n, sum(engaged_seconds) AS seconds,
                   CAST(max(viewed_at) AS DATE) AS last_seen_date
            FROM raw_pageviews GROUP BY reader_id
        )
        SELECT r.reader_id, md5(CAST(r.reader_id AS VARCHAR)) AS reader_key, r.email_domain, r.signup_date,
               r.acquisition_channel, r.country, r.age_band, r.marketing_opt_in,
               CAST(coalesce(s.n, 0) AS BIGINT) AS subscription_count,
               CAST(coalesce(s.active_n, 0) AS BIGINT) AS active_subscription_count,
               CAST(coalesce(s.mrr, 0) AS DECIMAL(28,2)) AS monthly_recurring_revenue_gbp,
               s.first_subscription_date, s.last_subscription_activity_date,
               CAST(coalesce(v.n, 0) AS BIGINT) AS lifetime_pageviews,
               CAST(coalesce(v.seconds, 0) AS BIGINT) AS lifetime_engaged_seconds,
               v.last_seen_date,
               CASE WHEN coalesce(s.active_n, 0) > 0 THEN 'subscriber'
                    WHEN coalesce(s.n, 0) > 0 THEN 'lapsed'
                    ELSE 'registered' END AS reader_status
        FROM raw_readers r
        LEFT JOIN subs s ON r.reader_id = s.reader_id
        LEFT JOIN views v ON r.reader_id = v.reader_id
    ), paywall AS (
        SELECT reader_id, count(*) AS events,
               count(*) FILTER (WHERE event_type = 'paywall_view') AS views,
               count(*) FILTER (WHERE conversion_status IN ('converted', 'trial_started')) AS conversions,
               sum(CAST(CAST(revenue_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS revenue
        FROM raw_paywall_events GROUP BY reader_id
    ), cohort AS (
        SELECT d.signup_date AS signup_cohort_date, d.acquisition_channel, d.country, d.age_band,
               count(*) AS registered_readers,
               count(*) FILTER (WHERE d.marketing_opt_in) AS marketing_opt_in_readers,
               count(*) FILTER (WHERE d.reader_status = 'subscriber') AS subscriber_readers,
               count(*) FILTER (WHERE d.reader_status = 'lapsed') AS lapsed_readers,
               sum(d.subscription_count) AS subscriptions_started,
               sum(d.active_subscription_count) AS active_subscriptions,
               sum(d.monthly_recurring_revenue_gbp) AS monthly_recurring_revenue_gbp,
               coalesce(sum(p.events), 0) AS paywall_events,
               coalesce(sum(p.views), 0) AS paywall_views,
               coalesce(sum(p.conversions), 0) AS paywall_conversions,
               coalesce(sum(p.revenue), 0) AS paywall_conversion_revenue_gbp
        FROM dim d LEFT JOIN paywall p ON d.reader_id = p.reader_id
        GROUP BY 1, 2, 3, 4
    )
    SELECT signup_cohort_date, acquisition_channel, country, age_band,
           CAST(registered_readers AS BIGINT) AS registered_readers,
           CAST(marketing_opt_in_readers AS BIGINT) AS marketing_opt_in_readers,
           CAST(subscriber_readers AS BIGINT) AS subscriber_readers,
           CAST(lapsed_readers AS BIGINT) AS lapsed_readers,
           CAST(subscriptions_started AS BIGINT) AS subscriptions_started,
           CAST(active_subscriptions AS BIGINT) AS active_subscriptions,
           CAST(monthly_recurring_revenue_gbp AS DECIMAL(28,2)) AS monthly_recurring_revenue_gbp,
           CAST(paywall_events AS BIGINT) AS paywall_events,
           CAST(paywall_views AS BIGINT) AS paywall_views,
           CAST(paywall_conversions AS BIGINT) AS paywall_conversions,
           CAST(paywall_conversion_revenue_gbp AS DECIMAL(28,2)) AS paywall_conversion_revenue_gbp,
           CAST(subscriber_readers AS DOUBLE) / nullif(CAST(registered_readers AS DOUBLE), 0)
               AS subscriber_conversion_rate,
           CAST(paywall_conversions AS DOUBLE) / nullif(CAST(paywall_views AS DOUBLE), 0)
               AS paywall_conversion_rate
    FROM cohort
),
dim AS (
    WITH revenue AS (
        WITH subs AS (
            SELECT reader_id, count(*) AS n,
                   count(*) FILTER (WHERE status = 'active') AS active_n,
                   sum(CAST(CAST(monthly_price_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS mrr,
                   min(started_at) AS first_subscription_date,
                   max(coalesce(ended_at, DATE '2025-06-01')) AS last_subscription_activity_date
            FROM raw_subscriptions GROUP BY reader_id
        ), views AS (
            SELECT reader_id, count(*) AS n, sum(engaged_seconds) AS seconds,
                   CAST(max(viewed_at) AS DATE) AS last_seen_date
            FROM raw_pageviews GROUP BY reader_id
        )
        SELECT r.reader_id, md5(CAST(r.reader_id AS VARCHAR)) AS reader_key, r.email_domain, r.signup_date,
               r.acquisition_channel, r.country, r.age_band, r.marketing_opt_in,
               CAST(coalesce(s.n, 0) AS BIGINT) AS subscription_count,
               CAST(coalesce(s.active_n, 0) AS BIGINT) AS active_subscription_count,
               CAST(coalesce(s.mrr, 0) AS DECIMAL(28,2)) AS monthly_recurring_revenue_gbp,
               s.first_subscription_date, s.last_subscription_activity_date,
               CAST(coalesce(v.n, 0) AS BIGINT) AS lifetime_pageviews,
               CAST(coalesce(v.seconds, 0) AS BIGINT) AS lifetime_engaged_seconds,
               v.last_seen_date,
               CASE WHEN coalesce(s.active_n, 0) > 0 THEN 'subscriber'
                    WHEN coalesce(s.n, 0) > 0 THEN 'lapsed'
                    ELSE 'registered' END AS reader_status
        FROM raw_readers r
        LEFT JOIN subs s ON r.reader_id = s.reader_id
        LEFT JOIN views v ON r.reader_id = v.reader_id
    )
    SELECT reader_key, reader_id, email_domain, signup_date, acquisition_channel, country, age_band,
           marketing_opt_in, reader_status, subscription_count, active_subscription_count,
           monthly_recurring_revenue_gbp, first_subscription_date, last_subscription_activity_date,
           lifetime_pageviews, lifetime_engaged_seconds, last_seen_date,
           CAST(lifetime_engaged_seconds AS DOUBLE) / nullif(CAST(lifetime_pageviews AS DOUBLE), 0)
               AS avg_lifetime_engaged_seconds
    FROM revenue
)
, a AS (
    SELECT signup_cohort_date, acquisition_channel, CAST(sum(registered_readers) AS BIGINT) AS registered_readers,
           CAST(sum(subscriber_readers) AS DOUBLE) / nullif(CAST(sum(registered_readers) AS DOUBLE), 0) AS subscriber_conversion_rate,
           CAST(sum(paywall_conversions) AS DOUBLE) / nullif(CAST(sum(paywall_views) AS DOUBLE), 0) AS paywall_conversion_rate
    FROM funnel GROUP BY 1, 2
), b AS (
    SELECT signup_date AS signup_cohort_date, acquisition_channel,
           CAST(sum(lifetime_engaged_seconds) AS DOUBLE) / nullif(CAST(sum(lifetime_pageviews) AS DOUBLE), 0) AS avg_lifetime_engaged_seconds
    FROM dim GROUP BY 1, 2
)
SELECT coalesce(a.signup_cohort_date, b.signup_cohort_date) AS signup_cohort_date,
       coalesce(a.acquisition_channel, b.acquisition_channel) AS acquisition_channel,
       a.registered_readers, a.subscriber_conversion_rate, a.paywall_conversion_rate,
       b.avg_lifetime_engaged_seconds
FROM a FULL OUTER JOIN b
  ON a.signup_cohort_date IS NOT DISTINCT FROM b.signup_cohort_date
 AND a.acquisition_channel IS NOT DISTINCT FROM b.acquisition_channel
