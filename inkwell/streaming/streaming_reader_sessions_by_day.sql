-- Sessions of the whole page-view table, split at midnight as well as by 30 minutes without a view.
WITH v AS (
    SELECT reader_id, viewed_at, CAST(viewed_at AS DATE) AS session_date, engaged_seconds,
           lag(viewed_at) OVER (PARTITION BY reader_id, CAST(viewed_at AS DATE) ORDER BY viewed_at) AS prev_at
    FROM raw_pageviews
    WHERE reader_id IS NOT NULL AND viewed_at IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN viewed_at < prev_at + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                  OVER (PARTITION BY reader_id, session_date ORDER BY viewed_at) AS session_no
    FROM v
)
SELECT reader_id, session_date, min(viewed_at) AS session_start, max(viewed_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS pageviews, CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds
FROM numbered
GROUP BY reader_id, session_date, session_no
