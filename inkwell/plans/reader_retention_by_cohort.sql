-- Distinct readers of a signup cohort with a view in the calendar month k months after signup.
WITH cohorts AS (
    SELECT reader_id, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, acquisition_channel
    FROM raw_readers
    WHERE signup_date IS NOT NULL
), sizes AS (
    SELECT signup_month, acquisition_channel, count(*) AS cohort_readers FROM cohorts GROUP BY ALL
), active AS (
    SELECT c.signup_month, c.acquisition_channel,
           CAST(datediff('month', c.signup_month, v.viewed_at) AS INTEGER) AS months_since_signup,
           count(DISTINCT c.reader_id) AS active_readers
    FROM cohorts c JOIN raw_pageviews v USING (reader_id)
    WHERE v.viewed_at >= c.signup_month
    GROUP BY ALL
)
SELECT a.signup_month, a.acquisition_channel, a.months_since_signup, s.cohort_readers, a.active_readers,
       a.active_readers / s.cohort_readers AS retention_rate
FROM active a JOIN sizes s ON a.signup_month = s.signup_month
                          AND a.acquisition_channel IS NOT DISTINCT FROM s.acquisition_channel
