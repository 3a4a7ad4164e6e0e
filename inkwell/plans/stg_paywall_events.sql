-- Staging view of raw_paywall_events: MD5 key second, revenue in pounds at two decimals.
SELECT paywall_event_id, md5(CAST(paywall_event_id AS VARCHAR)) AS paywall_event_key, article_id,
       reader_id, event_at, event_type, offer_name, conversion_status,
       CAST(CAST(revenue_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_gbp
FROM raw_paywall_events
