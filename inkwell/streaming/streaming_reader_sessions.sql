-- Sessions of the whole page-view table: a view 30 minutes or more after the reader's previous view starts a new one.
WITH v AS (
    SELECT reader_id, viewed_at, engaged_seconds,
           lag(viewed_at) OVER (PARTITION BY reader_id ORDER BY viewed_at) AS prev_at
    FROM raw_pageviews
    WHERE reader_id IS NOT NULL AND viewed_at IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN prev_at IS NULL OR viewed_at >= prev_at + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM v
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY reader_id ORDER BY viewed_at, new_session DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)
SELECT reader_id, min(viewed_at) AS session_start, max(viewed_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS pageviews, CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds
FROM numbered
GROUP BY reader_id, session_no
