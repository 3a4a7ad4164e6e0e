-- Staging view of raw_pageviews: same rows (repeats kept), MD5 key of the id second.
SELECT pageview_id, md5(CAST(pageview_id AS VARCHAR)) AS pageview_key, article_id, reader_id,
       viewed_at, session_id, device_type, traffic_source, engaged_seconds, ad_impressions
FROM raw_pageviews
