-- Off-list values of staging columns with accepted lists.
SELECT 'stg_articles' AS model, 'section' AS column_name, CAST(section AS VARCHAR) AS value, count(*) AS occurrences FROM raw_articles WHERE section IS NOT NULL AND section NOT IN ('News', 'Culture', 'Business', 'Sports', 'Media', 'Entertainment') GROUP BY section
UNION ALL
SELECT 'stg_articles' AS model, 'primary_channel' AS column_name, CAST(primary_channel AS VARCHAR) AS value, count(*) AS occurrences FROM raw_articles WHERE primary_channel IS NOT NULL AND primary_channel NOT IN ('search', 'social', 'newsletter') GROUP BY primary_channel
UNION ALL
SELECT 'stg_readers' AS model, 'acquisition_channel' AS column_name, CAST(acquisition_channel AS VARCHAR) AS value, count(*) AS occurrences FROM raw_readers WHERE acquisition_channel IS NOT NULL AND acquisition_channel NOT IN ('newsletter', 'search', 'social', 'referral') GROUP BY acquisition_channel
UNION ALL
SELECT 'stg_subscriptions' AS model, 'status' AS column_name, CAST(status AS VARCHAR) AS value, count(*) AS occurrences FROM raw_subscriptions WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'trial') GROUP BY status
UNION ALL
SELECT 'stg_newsletter_sends' AS model, 'send_status' AS column_name, CAST(send_status AS VARCHAR) AS value, count(*) AS occurrences FROM raw_newsletter_sends WHERE send_status IS NOT NULL AND send_status NOT IN ('sent', 'bounced') GROUP BY send_status
UNION ALL
SELECT 'stg_paywall_events' AS model, 'event_type' AS column_name, CAST(event_type AS VARCHAR) AS value, count(*) AS occurrences FROM raw_paywall_events WHERE event_type IS NOT NULL AND event_type NOT IN ('paywall_view', 'meter_limit') GROUP BY event_type
UNION ALL
SELECT 'stg_paywall_events' AS model, 'conversion_status' AS column_name, CAST(conversion_status AS VARCHAR) AS value, count(*) AS occurrences FROM raw_paywall_events WHERE conversion_status IS NOT NULL AND conversion_status NOT IN ('viewed', 'converted', 'dismissed', 'trial_started') GROUP BY conversion_status
