-- Id values repeated in staging columns declared unique.
SELECT 'stg_articles' AS model, 'article_id' AS column_name, CAST(article_id AS BIGINT) AS value, count(*) AS occurrences FROM raw_articles WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_readers' AS model, 'reader_id' AS column_name, CAST(reader_id AS BIGINT) AS value, count(*) AS occurrences FROM raw_readers WHERE reader_id IS NOT NULL GROUP BY reader_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_pageviews' AS model, 'pageview_id' AS column_name, CAST(pageview_id AS BIGINT) AS value, count(*) AS occurrences FROM raw_pageviews WHERE pageview_id IS NOT NULL GROUP BY pageview_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_subscriptions' AS model, 'subscription_id' AS column_name, CAST(subscription_id AS BIGINT) AS value, count(*) AS occurrences FROM raw_subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_ad_campaigns' AS model, 'campaign_id' AS column_name, CAST(campaign_id AS BIGINT) AS value, count(*) AS occurrences FROM raw_ad_campaigns WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_newsletter_sends' AS model, 'send_id' AS column_name, CAST(send_id AS BIGINT) AS value, count(*) AS occurrences FROM raw_newsletter_sends WHERE send_id IS NOT NULL GROUP BY send_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_paywall_events' AS model, 'paywall_event_id' AS column_name, CAST(paywall_event_id AS BIGINT) AS value, count(*) AS occurrences FROM raw_paywall_events WHERE paywall_event_id IS NOT NULL GROUP BY paywall_event_id HAVING count(*) > 1
