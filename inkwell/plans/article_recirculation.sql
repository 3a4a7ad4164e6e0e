-- Steps between articles within a session.
WITH views AS (
    SELECT DISTINCT session_id, viewed_at, pageview_id, article_id FROM raw_pageviews
    WHERE session_id IS NOT NULL AND viewed_at IS NOT NULL AND article_id IS NOT NULL
), steps AS (
    SELECT article_id, lead(article_id) OVER (
        PARTITION BY session_id ORDER BY viewed_at, pageview_id, article_id) AS next_article_id
    FROM views
)
SELECT article_id, next_article_id, count(*) AS views,
       count(*) / CAST((SELECT count(*) FROM steps t WHERE t.article_id = steps.article_id) AS DOUBLE) AS share_of_views
FROM steps GROUP BY article_id, next_article_id
