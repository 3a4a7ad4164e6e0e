-- Final state of streaming campaign delivery: known campaigns against in-flight views.
WITH delivery AS (
    SELECT c.campaign_id, count(DISTINCT p.pageview_id) AS campaign_pageviews,
           sum(p.ad_impressions) AS delivered_impressions
    FROM raw_ad_campaigns c
    LEFT JOIN raw_pageviews p
      ON c.article_id = p.article_id
     AND CAST(p.viewed_at AS DATE) BETWEEN c.flight_start_date AND c.flight_end_date
    GROUP BY c.campaign_id
)
SELECT c.campaign_id, CAST(coalesce(d.campaign_pageviews, 0) AS BIGINT) AS campaign_pageviews,
       CAST(coalesce(d.delivered_impressions, 0) AS BIGINT) AS delivered_impressions,
       CAST(coalesce(d.delivered_impressions, 0) AS DOUBLE) / nullif(CAST(c.booked_impressions AS DOUBLE), 0) AS delivery_rate
FROM raw_ad_campaigns c
JOIN raw_articles a ON c.article_id = a.article_id
LEFT JOIN delivery d ON c.campaign_id = d.campaign_id
