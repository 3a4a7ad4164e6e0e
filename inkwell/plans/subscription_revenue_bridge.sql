-- Revenue bridge: every reader's revenue at every month's end, compared with the month before.
WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(started_at)), DATE '2025-05-01', INTERVAL 1 MONTH)) AS DATE) AS m
    FROM raw_subscriptions
), owners AS (
    SELECT *, coalesce('r' || reader_id, 's' || subscription_id) AS owner FROM raw_subscriptions
), held AS (
    SELECT m, owner, sum(coalesce(monthly_price_pence, 0)) / CAST(100 AS DECIMAL(18,2)) AS gbp
    FROM months JOIN owners ON started_at <= last_day(m) AND (ended_at IS NULL OR ended_at >= last_day(m))
    GROUP BY m, owner
), pairs AS (
    SELECT months.m, o.owner, p.gbp AS before, n.gbp AS now,
           EXISTS (SELECT 1 FROM held h WHERE h.owner = o.owner AND h.m < months.m) AS known
    FROM months CROSS JOIN (SELECT DISTINCT owner FROM held) o
    LEFT JOIN held p ON p.owner = o.owner AND p.m = months.m - INTERVAL 1 MONTH
    LEFT JOIN held n ON n.owner = o.owner AND n.m = months.m
)
SELECT m AS report_month, coalesce(sum(before), 0) AS opening_gbp,
       coalesce(sum(now) FILTER (WHERE NOT known), 0) AS new_gbp,
       coalesce(sum(now) FILTER (WHERE known AND before IS NULL), 0) AS returning_gbp,
       coalesce(sum(now - before) FILTER (WHERE now > before), 0) AS expansion_gbp,
       coalesce(sum(now - before) FILTER (WHERE now < before), 0) AS contraction_gbp,
       coalesce(sum(-before) FILTER (WHERE now IS NULL), 0) AS churned_gbp,
       coalesce(sum(now), 0) AS closing_gbp
FROM pairs GROUP BY m
