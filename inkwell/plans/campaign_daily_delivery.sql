-- Daily pacing per known campaign: in-flight views per view date with running impressions.
WITH daily AS (
    SELECT c.campaign_id, CAST(p.viewed_at AS DATE) AS view_date,
           count(DISTINCT p.pageview_id) AS campaign_pageviews,
           sum(p.ad_impressions) AS delivered_impressions
    FROM raw_ad_campaigns c
    JOIN raw_articles a ON c.article_id = a.article_id
    JOIN raw_pageviews p
      ON c.article_id = p.article_id
     AND CAST(p.viewed_at AS DATE) BETWEEN c.flight_start_date AND c.flight_end_date
    GROUP BY 1, 2
)
SELECT campaign_id, view_date, CAST(campaign_pageviews AS BIGINT) AS campaign_pageviews,
       CAST(delivered_impressions AS BIGINT) AS delivered_impressions,
       CAST(coalesce(sum(delivered_impressions) OVER (PARTITION BY campaign_id ORDER BY view_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS cumulative_impressions
FROM daily
