-- Staging money outside declared inclusive bounds (price 0 to 100, revenue at least 0).
SELECT 'stg_subscriptions' AS model, 'monthly_price_gbp' AS column_name, subscription_id AS row_id,
       CAST(CAST(monthly_price_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS value
FROM raw_subscriptions
WHERE monthly_price_pence < 0 OR monthly_price_pence > 10000
UNION ALL
SELECT 'stg_paywall_events', 'revenue_gbp', paywall_event_id,
       CAST(CAST(revenue_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
FROM raw_paywall_events
WHERE revenue_pence < 0
