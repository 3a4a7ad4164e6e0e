-- Staging view of raw_newsletter_sends: same rows (re-deliveries kept), MD5 key second.
SELECT send_id, md5(CAST(send_id AS VARCHAR)) AS send_key, article_id, reader_id, sent_at,
       newsletter_name, send_status, opened_at, clicked_at
FROM raw_newsletter_sends
