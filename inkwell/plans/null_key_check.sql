-- Staging rows breaking a not-null test on a raw column.
SELECT 'stg_articles' AS model, 'article_id' AS column_name, article_id AS row_id FROM raw_articles WHERE article_id IS NULL
UNION ALL
SELECT 'stg_articles' AS model, 'section' AS column_name, article_id AS row_id FROM raw_articles WHERE section IS NULL
UNION ALL
SELECT 'stg_readers' AS model, 'reader_id' AS column_name, reader_id AS row_id FROM raw_readers WHERE reader_id IS NULL
UNION ALL
SELECT 'stg_pageviews' AS model, 'pageview_id' AS column_name, pageview_id AS row_id FROM raw_pageviews WHERE pageview_id IS NULL
UNION ALL
SELECT 'stg_pageviews' AS model, 'article_id' AS column_name, pageview_id AS row_id FROM raw_pageviews WHERE article_id IS NULL
UNION ALL
SELECT 'stg_pageviews' AS model, 'reader_id' AS column_name, pageview_id AS row_id FROM raw_pageviews WHERE reader_id IS NULL
UNION ALL
SELECT 'stg_subscriptions' AS model, 'subscription_id' AS column_name, subscription_id AS row_id FROM raw_subscriptions WHERE subscription_id IS NULL
UNION ALL
SELECT 'stg_ad_campaigns' AS model, 'campaign_id' AS column_name, campaign_id AS row_id FROM raw_ad_campaigns WHERE campaign_id IS NULL
UNION ALL
SELECT 'stg_newsletter_sends' AS model, 'send_id' AS column_name, send_id AS row_id FROM raw_newsletter_sends WHERE send_id IS NULL
UNION ALL
SELECT 'stg_newsletter_sends' AS model, 'article_id' AS column_name, send_id AS row_id FROM raw_newsletter_sends WHERE article_id IS NULL
UNION ALL
SELECT 'stg_newsletter_sends' AS model, 'reader_id' AS column_name, send_id AS row_id FROM raw_newsletter_sends WHERE reader_id IS NULL
UNION ALL
SELECT 'stg_newsletter_sends' AS model, 'send_status' AS column_name, send_id AS row_id FROM raw_newsletter_sends WHERE send_status IS NULL
UNION ALL
SELECT 'stg_paywall_events' AS model, 'paywall_event_id' AS column_name, paywall_event_id AS row_id FROM raw_paywall_events WHERE paywall_event_id IS NULL
UNION ALL
SELECT 'stg_paywall_events' AS model, 'article_id' AS column_name, paywall_event_id AS row_id FROM raw_paywall_events WHERE article_id IS NULL
UNION ALL
SELECT 'stg_paywall_events' AS model, 'reader_id' AS column_name, paywall_event_id AS row_id FROM raw_paywall_events WHERE reader_id IS NULL
UNION ALL
SELECT 'stg_paywall_events' AS model, 'event_type' AS column_name, paywall_event_id AS row_id FROM raw_paywall_events WHERE event_type IS NULL
UNION ALL
SELECT 'stg_paywall_events' AS model, 'conversion_status' AS column_name, paywall_event_id AS row_id FROM raw_paywall_events WHERE conversion_status IS NULL
