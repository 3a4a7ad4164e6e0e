-- Company-wide daily MRR on every day of 2025-03-01 to 2025-05-31.
WITH subs AS (
    WITH dates AS (
        SELECT started_at AS report_date FROM raw_subscriptions WHERE started_at IS NOT NULL
        UNION
        SELECT ended_at FROM raw_subscriptions WHERE ended_at IS NOT NULL
    ), daily AS (
        SELECT d.report_date, s.plan_name, s.billing_period, s.status,
               count(*) FILTER (WHERE s.started_at = d.report_date) AS subscription_starts,
               count(*) FILTER (WHERE s.ended_at = d.report_date) AS subscription_cancellations,
               count(*) FILTER (WHERE s.status = 'active') AS active_subscriptions,
               count(*) FILTER (WHERE s.status = 'trial') AS trial_subscriptions,
               sum(CASE WHEN s.status IN ('active', 'trial')
                        THEN CAST(CAST(s.monthly_price_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
                        ELSE 0 END) AS mrr
        FROM dates d
        JOIN raw_subscriptions s
          ON s.started_at <= d.report_date
         AND coalesce(s.ended_at, DATE '9999-12-31') >= d.report_date
        GROUP BY 1, 2, 3, 4
    )
    SELECT report_date, plan_name, billing_period, status,
           CAST(subscription_starts AS BIGINT) AS subscription_starts,
           CAST(subscription_cancellations AS BIGINT) AS subscription_cancellations,
           CAST(active_subscriptions AS BIGINT) AS active_subscriptions,
           CAST(trial_subscriptions AS BIGINT) AS trial_subscriptions,
           CAST(mrr AS DECIMAL(28,2)) AS monthly_recurring_revenue_gbp,
           CAST(sum(mrr) OVER (PARTITION BY report_date) AS DECIMAL(28,2)) AS total_monthly_recurring_revenue_gbp
    FROM daily
)
SELECT CAST(g.d AS DATE) AS date_day,
       CAST((SELECT max(total_monthly_recurring_revenue_gbp) FROM subs WHERE report_date = CAST(g.d AS DATE)) AS DECIMAL(28,2))
           AS subscription_total_monthly_recurring_revenue_gbp
FROM generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-05-31', INTERVAL 1 DAY) AS g(d)
