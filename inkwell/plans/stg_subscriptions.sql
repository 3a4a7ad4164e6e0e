-- Staging view of raw_subscriptions: MD5 key second, price in pounds at two decimals.
SELECT subscription_id, md5(CAST(subscription_id AS VARCHAR)) AS subscription_key, reader_id,
       started_at, ended_at, plan_name, billing_period,
       CAST(CAST(monthly_price_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS monthly_price_gbp,
       status
FROM raw_subscriptions
