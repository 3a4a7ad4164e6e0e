-- Page-view freshness one hour, three hours and two days after the newest view.
WITH newest AS (SELECT max(viewed_at) AS max_loaded_at FROM raw_pageviews),
clocks AS (
    SELECT max_loaded_at + INTERVAL 1 HOUR AS checked_at, max_loaded_at FROM newest
    UNION ALL SELECT max_loaded_at + INTERVAL 3 HOUR, max_loaded_at FROM newest
    UNION ALL SELECT max_loaded_at + INTERVAL 2 DAY, max_loaded_at FROM newest
)
SELECT checked_at, max_loaded_at, date_diff('second', max_loaded_at, checked_at) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN date_diff('second', max_loaded_at, checked_at) > 86400 THEN 'error'
            WHEN date_diff('second', max_loaded_at, checked_at) > 7200 THEN 'warn'
            ELSE 'pass' END AS status
FROM clocks
