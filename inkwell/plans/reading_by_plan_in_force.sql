-- Reading by plan: each view looks up the subscription in force on its day.
WITH views AS (
    SELECT row_number() OVER () AS n, * FROM raw_pageviews
), chosen AS (
    SELECT v.n, s.subscription_id, s.plan_name
    FROM views v JOIN raw_subscriptions s ON s.reader_id = v.reader_id
     AND s.started_at <= CAST(v.viewed_at AS DATE)
     AND (s.ended_at IS NULL OR s.ended_at >= CAST(v.viewed_at AS DATE))
    QUALIFY row_number() OVER (PARTITION BY v.n ORDER BY s.started_at DESC, s.subscription_id DESC) = 1
)
SELECT a.section, c.subscription_id IS NOT NULL AS subscribed, c.plan_name, count(*) AS pageviews,
       count(DISTINCT v.reader_id) AS unique_readers, CAST(sum(v.engaged_seconds) AS BIGINT) AS engaged_seconds
FROM views v LEFT JOIN chosen c USING (n) LEFT JOIN raw_articles a ON a.article_id = v.article_id
GROUP BY ALL
