-- Active readers: every day joined to the views of the 28 days that end with it.
WITH views AS (
    SELECT DISTINCT a.section, CAST(v.viewed_at AS DATE) AS day, v.reader_id
    FROM raw_pageviews v JOIN raw_articles a USING (article_id)
    WHERE v.reader_id IS NOT NULL AND v.viewed_at IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM views
)
SELECT v.section, d.activity_date,
       count(DISTINCT v.reader_id) FILTER (WHERE v.day = d.activity_date) AS readers_1d,
       count(DISTINCT v.reader_id) FILTER (WHERE v.day > d.activity_date - 7) AS readers_7d,
       count(DISTINCT v.reader_id) AS readers_28d
FROM days d JOIN views v ON v.day <= d.activity_date AND v.day > d.activity_date - 28
GROUP BY ALL
