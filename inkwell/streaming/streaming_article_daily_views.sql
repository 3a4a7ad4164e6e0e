-- Final state of the streaming daily views per article: the same aggregation over the whole table.
SELECT article_id, CAST(viewed_at AS DATE) AS view_date, count(*) AS pageviews,
       CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds,
       CAST(sum(ad_impressions) AS BIGINT) AS ad_impressions
FROM raw_pageviews
WHERE article_id IS NOT NULL AND viewed_at IS NOT NULL
GROUP BY 1, 2
