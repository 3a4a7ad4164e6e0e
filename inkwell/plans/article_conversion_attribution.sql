-- Each conversion is shared equally among the distinct articles its reader viewed in the 7 days before it.
WITH conversions AS (
    SELECT paywall_event_id, reader_id, event_at, coalesce(revenue_pence, 0) / 100.0 AS revenue_gbp
    FROM raw_paywall_events
    WHERE conversion_status IN ('converted', 'trial_started')
), viewed AS (
    SELECT DISTINCT c.paywall_event_id, v.article_id
    FROM conversions c
    JOIN raw_pageviews v ON v.reader_id = c.reader_id
                        AND v.viewed_at BETWEEN c.event_at - INTERVAL 7 DAY AND c.event_at
    WHERE v.article_id IS NOT NULL
), shares AS (
    SELECT v.article_id, c.revenue_gbp,
           CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY c.paywall_event_id) AS share
    FROM conversions c LEFT JOIN viewed v USING (paywall_event_id)
)
SELECT article_id, count(*) AS assisted_conversions, sum(share) AS credited_conversions,
       sum(revenue_gbp * share) AS credited_revenue_gbp
FROM shares
GROUP BY article_id
