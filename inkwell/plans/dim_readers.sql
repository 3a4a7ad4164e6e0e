-- Reader dimension as of 2025-06-01: attributes, status, rollups, average seconds per view.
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
