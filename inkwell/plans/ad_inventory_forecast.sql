-- Ad impressions expected of each section in the week from 2025-06-01, from the same weekday in the four weeks before.
WITH grid AS (
  SELECT s.section, DATE '2025-06-01' + CAST(d.n AS INTEGER) AS day, w.week
  FROM (SELECT DISTINCT section FROM raw_articles) s, range(0, 7) d(n), range(1, 6) w(week)),
daily AS (
  SELECT a.section, CAST(p.viewed_at AS DATE) AS day, SUM(p.ad_impressions) AS impressions
  FROM raw_pageviews p JOIN raw_articles a ON a.article_id = p.article_id
  GROUP BY 1, 2),
filled AS (
  SELECT g.section, g.day, g.week, COALESCE(d.impressions, 0) AS impressions
  FROM grid g LEFT JOIN daily d
    ON d.section IS NOT DISTINCT FROM g.section AND d.day = g.day - CAST(7 * g.week AS INTEGER))
SELECT section, day,
       CAST(SUM(impressions) FILTER (week <= 4) AS DOUBLE) / 4 AS expected_impressions,
       CAST(MIN(impressions) FILTER (week <= 4) AS BIGINT) AS safe_impressions,
       CAST(SUM(impressions) FILTER (week >= 2) AS DOUBLE) / 4 AS expected_last_week,
       CAST(SUM(impressions) FILTER (week = 1) AS BIGINT) AS came_last_week
FROM filled GROUP BY section, day
