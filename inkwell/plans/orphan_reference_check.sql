-- Child rows whose article or reader id has no parent row.
SELECT 'stg_pageviews' AS model, 'article_id' AS column_name, c.pageview_id AS row_id, c.article_id AS missing_id FROM raw_pageviews c WHERE c.article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_articles p WHERE p.article_id = c.article_id)
UNION ALL
SELECT 'stg_pageviews' AS model, 'reader_id' AS column_name, c.pageview_id AS row_id, c.reader_id AS missing_id FROM raw_pageviews c WHERE c.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_readers p WHERE p.reader_id = c.reader_id)
UNION ALL
SELECT 'stg_subscriptions' AS model, 'reader_id' AS column_name, c.subscription_id AS row_id, c.reader_id AS missing_id FROM raw_subscriptions c WHERE c.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_readers p WHERE p.reader_id = c.reader_id)
UNION ALL
SELECT 'stg_ad_campaigns' AS model, 'article_id' AS column_name, c.campaign_id AS row_id, c.article_id AS missing_id FROM raw_ad_campaigns c WHERE c.article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_articles p WHERE p.article_id = c.article_id)
UNION ALL
SELECT 'stg_newsletter_sends' AS model, 'article_id' AS column_name, c.send_id AS row_id, c.article_id AS missing_id FROM raw_newsletter_sends c WHERE c.article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_articles p WHERE p.article_id = c.article_id)
UNION ALL
SELECT 'stg_newsletter_sends' AS model, 'reader_id' AS column_name, c.send_id AS row_id, c.reader_id AS missing_id FROM raw_newsletter_sends c WHERE c.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_readers p WHERE p.reader_id = c.reader_id)
UNION ALL
SELECT 'stg_paywall_events' AS model, 'article_id' AS column_name, c.paywall_event_id AS row_id, c.article_id AS missing_id FROM raw_paywall_events c WHERE c.article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_articles p WHERE p.article_id = c.article_id)
UNION ALL
SELECT 'stg_paywall_events' AS model, 'reader_id' AS column_name, c.paywall_event_id AS row_id, c.reader_id AS missing_id FROM raw_paywall_events c WHERE c.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_readers p WHERE p.reader_id = c.reader_id)
