-- Staging view of raw_readers: same rows, MD5 key of the id second.
SELECT reader_id, md5(CAST(reader_id AS VARCHAR)) AS reader_key, email_domain, signup_date,
       acquisition_channel, country, age_band, marketing_opt_in
FROM raw_readers
