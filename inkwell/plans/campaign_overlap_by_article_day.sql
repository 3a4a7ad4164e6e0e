-- Article-days covered by two or more known flights, with impressions counted more than once.
WITH days AS (
    SELECT c.article_id, CAST(g.d AS DATE) AS flight_day, count(*) AS campaigns_in_flight
    FROM raw_ad_campaigns c
    JOIN raw_articles a ON c.article_id = a.article_id,
    LATERAL generate_series(CAST(c.flight_start_date AS TIMESTAMP), CAST(c.flight_end_date AS TIMESTAMP),
                            INTERVAL 1 DAY) AS g(d)
    WHERE c.flight_start_date IS NOT NULL AND c.flight_end_date IS NOT NULL
      AND c.flight_start_date <= c.flight_end_date
    GROUP BY 1, 2
    HAVING count(*) >= 2
), views AS (
    SELECT article_id, CAST(viewed_at AS DATE) AS flight_day, count(*) AS pageviews,
           sum(ad_impressions) AS impressions
    FROM raw_pageviews GROUP BY 1, 2
)
SELECT d.article_id, d.flight_day, CAST(d.campaigns_in_flight AS BIGINT) AS campaigns_in_flight,
       CAST(coalesce(v.pageviews, 0) AS BIGINT) AS pageviews,
       CAST(coalesce(v.impressions, 0) AS BIGINT) AS delivered_impressions,
       CAST(coalesce(v.impressions, 0) * d.campaigns_in_flight AS BIGINT) AS attributed_impressions
FROM days d LEFT JOIN views v ON d.article_id = v.article_id AND d.flight_day = v.flight_day
