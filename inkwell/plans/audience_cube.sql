-- Audience by every subset of four dimensions.
WITH views AS (
    SELECT CAST(date_trunc('month', v.viewed_at) AS DATE) AS view_month, a.section, v.device_type, v.traffic_source,
           v.reader_id, v.session_id, v.engaged_seconds
    FROM raw_pageviews v JOIN raw_articles a USING (article_id)
)
SELECT concat_ws(',', CASE WHEN grouping(view_month) = 0 THEN 'view_month' END,
                      CASE WHEN grouping(section) = 0 THEN 'section' END,
                      CASE WHEN grouping(device_type) = 0 THEN 'device_type' END,
                      CASE WHEN grouping(traffic_source) = 0 THEN 'traffic_source' END) AS grouped_by,
       view_month, section, device_type, traffic_source, count(*) AS pageviews,
       count(DISTINCT reader_id) AS unique_readers, count(DISTINCT session_id) AS sessions,
       CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds
FROM views GROUP BY CUBE (view_month, section, device_type, traffic_source)
HAVING count(*) > 0
