-- Final state of the streaming hourly paywall outcomes by offer.
SELECT date_trunc('hour', event_at) AS hour_start, offer_name, count(*) AS paywall_events,
       count(*) FILTER (WHERE event_type = 'paywall_view') AS paywall_views,
       count(*) FILTER (WHERE conversion_status IN ('converted', 'trial_started')) AS paywall_conversions,
       CAST(sum(CAST(CAST(revenue_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue_gbp
FROM raw_paywall_events
WHERE event_at IS NOT NULL
GROUP BY 1, 2
