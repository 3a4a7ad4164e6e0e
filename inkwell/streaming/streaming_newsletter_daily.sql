-- Final state of the streaming daily newsletter report, each send_id counted once.
WITH sends AS (SELECT DISTINCT * FROM raw_newsletter_sends WHERE sent_at IS NOT NULL)
SELECT CAST(sent_at AS DATE) AS send_date, newsletter_name, count(*) AS sends,
       count(*) FILTER (WHERE send_status = 'sent') AS delivered_sends,
       count(*) FILTER (WHERE opened_at IS NOT NULL) AS opens,
       count(*) FILTER (WHERE clicked_at IS NOT NULL) AS clicks
FROM sends
GROUP BY 1, 2
