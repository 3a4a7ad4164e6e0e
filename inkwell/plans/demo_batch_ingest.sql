-- Page views with the three demo rows of batch 'nightly-demo-01' at 2025-06-01 06:00 upserted.
WITH h AS (SELECT CAST(('0x' || substr(md5('nightly-demo-01'), 1, 15)) AS BIGINT) AS h),
demo(n, article_id, reader_id, minutes_before, device_type, traffic_source, engaged_seconds, ad_impressions) AS (
    VALUES (1, 1005, 2008, 4, 'desktop', 'newsletter', 185, 6),
           (2, 1003, 2001, 2, 'mobile', 'newsletter', 142, 5),
           (3, 1001, 2002, 0, 'mobile', 'search', 96, 4)
), batch AS (
    SELECT CAST(900000000000 + (h.h % 100000000) * 10 + n AS BIGINT) AS pageview_id,
           CAST(article_id AS BIGINT) AS article_id, CAST(reader_id AS BIGINT) AS reader_id,
           TIMESTAMP '2025-06-01 06:00:00' - to_minutes(minutes_before) AS viewed_at,
           'demo_' || CAST(h.h AS VARCHAR) || '_' || CAST(n AS VARCHAR) AS session_id,
           device_type, traffic_source, CAST(engaged_seconds AS BIGINT) AS engaged_seconds,
           CAST(ad_impressions AS BIGINT) AS ad_impressions
    FROM demo, h
)
SELECT * FROM raw_pageviews WHERE pageview_id NOT IN (SELECT pageview_id FROM batch)
UNION ALL
SELECT * FROM batch
