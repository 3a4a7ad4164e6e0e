-- Scheduled build at 2025-06-01: a model is built only when every model it reads was built and passed its tests.
WITH stg_articles AS (
    SELECT article_id, md5(CAST(article_id AS VARCHAR)) AS article_key, headline, section, author,
           published_at, primary_channel, word_count, is_premium
    FROM raw_articles
),
stg_readers AS (
    SELECT reader_id, md5(CAST(reader_id AS VARCHAR)) AS reader_key, email_domain, signup_date,
           acquisition_channel, country, age_band, marketing_opt_in
    FROM raw_readers
),
stg_pageviews AS (
    SELECT pageview_id, md5(CAST(pageview_id AS VARCHAR)) AS pageview_key, article_id, reader_id,
           viewed_at, session_id, device_type, traffic_source, engaged_seconds, ad_impressions
    FROM raw_pageviews
),
stg_subscriptions AS (
    SELECT subscription_id, md5(CAST(subscription_id AS VARCHAR)) AS subscription_key, reader_id,
           started_at, ended_at, plan_name, billing_period,
           CAST(CAST(monthly_price_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS monthly_price_gbp,
           status
    FROM raw_subscriptions
),
stg_ad_campaigns AS (
    SELECT campaign_id, md5(CAST(campaign_id AS VARCHAR)) AS campaign_key, article_id, campaign_name,
           advertiser_category, flight_start_date, flight_end_date,
           CAST(CAST(spend_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS spend_gbp,
           booked_impressions
    FROM raw_ad_campaigns
),
stg_newsletter_sends AS (
    SELECT send_id, md5(CAST(send_id AS VARCHAR)) AS send_key, article_id, reader_id, sent_at,
           newsletter_name, send_status, opened_at, clicked_at
    FROM raw_newsletter_sends
),
stg_paywall_events AS (
    SELECT paywall_event_id, md5(CAST(paywall_event_id AS VARCHAR)) AS paywall_event_key, article_id,
           reader_id, event_at, event_type, offer_name, conversion_status,
           CAST(CAST(revenue_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_gbp
    FROM raw_paywall_events
),
int_article_engagement AS (
    WITH views AS (
        SELECT article_id,
               count(*) AS pageviews,
               count(DISTINCT reader_id) AS unique_readers,
               count(DISTINCT session_id) AS sessions,
               CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds,
               CAST(sum(ad_impressions) AS BIGINT) AS delivered_ad_impressions,
               CAST(min(viewed_at) AS DATE) AS first_viewed_date,
               CAST(max(viewed_at) AS DATE) AS last_viewed_date
        FROM raw_pageviews
        GROUP BY article_id
    ), booked AS (
        SELECT article_id,
               count(*) AS campaign_rows,
               sum(CAST(CAST(spend_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS booked_spend,
               sum(booked_impressions) AS booked_imps
        FROM raw_ad_campaigns
        GROUP BY article_id
    )
    SELECT v.article_id, v.pageviews, v.unique_readers, v.sessions, v.engaged_seconds,
           v.delivered_ad_impressions, v.first_viewed_date, v.last_viewed_date,
           CAST(coalesce(b.campaign_rows, 0) AS BIGINT) AS campaign_count,
           CAST(coalesce(b.booked_spend, 0) AS DECIMAL(28,2)) AS booked_ad_revenue_gbp,
           CAST(coalesce(b.booked_imps, 0) AS BIGINT) AS booked_impressions,
           CAST(v.engaged_seconds AS DOUBLE) / nullif(CAST(v.pageviews AS DOUBLE), 0) AS avg_engaged_seconds,
           CAST(b.booked_spend * 1000 AS DOUBLE) / nullif(CAST(b.booked_imps AS DOUBLE), 0) AS booked_cpm_gbp
    FROM views v
    LEFT JOIN booked b ON v.article_id = b.article_id
),
int_reader_revenue AS (
    WITH subs AS (
        SELECT reader_id, count(*) AS n,
               count(*) FILTER (WHERE status = 'active') AS active_n,
               sum(CAST(CAST(monthly_price_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS mrr,
               min(started_at) AS first_subscription_date,
               max(coalesce(ended_at, DATE '2025-06-01')) AS last_subscription_activity_date
        FROM raw_subscriptions GROUP BY reader_id
    ), views AS (
        SELECT reader_id, count(*) AS n, sum(engaged_seconds) AS seconds,
               CAST(max(viewed_at) AS DATE) AS last_seen_date
        FROM raw_pageviews GROUP BY reader_id
    )
    SELECT r.reader_id, md5(CAST(r.reader_id AS VARCHAR)) AS reader_key, r.email_domain, r.signup_date,
           r.acquisition_channel, r.country, r.age_band, r.marketing_opt_in,
           CAST(coalesce(s.n, 0) AS BIGINT) AS subscription_count,
           CAST(coalesce(s.active_n, 0) AS BIGINT) AS active_subscription_count,
           CAST(coalesce(s.mrr, 0) AS DECIMAL(28,2)) AS monthly_recurring_revenue_gbp,
           s.first_subscription_date, s.last_subscription_activity_date,
           CAST(coalesce(v.n, 0) AS BIGINT) AS lifetime_pageviews,
           CAST(coalesce(v.seconds, 0) AS BIGINT) AS lifetime_engaged_seconds,
           v.last_seen_date,
           CASE WHEN coalesce(s.active_n, 0) > 0 THEN 'subscriber'
                WHEN coalesce(s.n, 0) > 0 THEN 'lapsed'
                ELSE 'registered' END AS reader_status
    FROM raw_readers r
    LEFT JOIN subs s ON r.reader_id = s.reader_id
    LEFT JOIN views v ON r.reader_id = v.reader_id
),
fct_article_performance AS (
    WITH views AS (
        SELECT article_id,
               count(*) AS pageviews,
               count(DISTINCT reader_id) AS unique_readers,
               count(DISTINCT session_id) AS sessions,
               CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds,
               CAST(sum(ad_impressions) AS BIGINT) AS delivered_ad_impressions,
               CAST(min(viewed_at) AS DATE) AS first_viewed_date,
               CAST(max(viewed_at) AS DATE) AS last_viewed_date
        FROM raw_pageviews
        GROUP BY article_id
    ), booked AS (
        SELECT article_id,
               count(*) AS campaign_rows,
               sum(CAST(CAST(spend_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS booked_spend,
               sum(booked_impressions) AS booked_imps
        FROM raw_ad_campaigns
        GROUP BY article_id
    ), engagement AS (
        SELECT v.*,
               coalesce(b.campaign_rows, 0) AS campaign_count,
               coalesce(b.booked_spend, 0) AS booked_ad_revenue_gbp,
               coalesce(b.booked_imps, 0) AS booked_impressions,
               CAST(v.engaged_seconds AS DOUBLE) / nullif(CAST(v.pageviews AS DOUBLE), 0) AS avg_engaged_seconds,
               CAST(b.booked_spend * 1000 AS DOUBLE) / nullif(CAST(b.booked_imps AS DOUBLE), 0) AS booked_cpm_gbp
        FROM views v
        LEFT JOIN booked b ON v.article_id = b.article_id
    )
    SELECT md5(CAST(a.article_id AS VARCHAR)) AS article_key, a.article_id, a.headline, a.section,
           a.author, a.published_at, a.primary_channel, a.word_count, a.is_premium,
           CAST(coalesce(e.pageviews, 0) AS BIGINT) AS pageviews,
           CAST(coalesce(e.unique_readers, 0) AS BIGINT) AS unique_readers,
           CAST(coalesce(e.sessions, 0) AS BIGINT) AS sessions,
           CAST(coalesce(e.engaged_seconds, 0) AS BIGINT) AS engaged_seconds,
           CAST(coalesce(e.delivered_ad_impressions, 0) AS BIGINT) AS delivered_ad_impressions,
           e.first_viewed_date, e.last_viewed_date,
           CAST(coalesce(e.campaign_count, 0) AS BIGINT) AS campaign_count,
           CAST(coalesce(e.booked_ad_revenue_gbp, 0) AS DECIMAL(28,2)) AS booked_ad_revenue_gbp,
           CAST(coalesce(e.booked_impressions, 0) AS BIGINT) AS booked_impressions,
           e.avg_engaged_seconds, e.booked_cpm_gbp,
           CAST(now() AS TIMESTAMP) AS updated_at
    FROM raw_articles a
    LEFT JOIN engagement e ON a.article_id = e.article_id
),
dim_readers AS (
    WITH revenue AS (
        WITH subs AS (
            SELECT reader_id, count(*) AS n,
                   count(*) FILTER (WHERE status = 'active') AS active_n,
                   sum(CAST(CAST(monthly_price_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS mrr,
                   min(started_at) AS first_subscription_date,
                   max(coalesce(ended_at, DATE '2025-06-01')) AS last_subscription_activity_date
            FROM raw_subscriptions GROUP BY reader_id
        ), views AS (
            SELECT reader_id, count(*) AS n, sum(engaged_seconds) AS seconds,
                   CAST(max(viewed_at) AS DATE) AS last_seen_date
            FROM raw_pageviews GROUP BY reader_id
        )
        SELECT r.reader_id, md5(CAST(r.reader_id AS VARCHAR)) AS reader_key, r.email_domain, r.signup_date,
               r.acquisition_channel, r.country, r.age_band, r.marketing_opt_in,
               CAST(coalesce(s.n, 0) AS BIGINT) AS subscription_count,
               CAST(coalesce(s.active_n, 0) AS BIGINT) AS active_subscription_count,
               CAST(coalesce(s.mrr, 0) AS DECIMAL(28,2)) AS monthly_recurring_revenue_gbp,
               s.first_subscription_date, s.last_subscription_activity_date,
               CAST(coalesce(v.n, 0) AS BIGINT) AS lifetime_pageviews,
               CAST(coalesce(v.seconds, 0) AS BIGINT) AS lifetime_engaged_seconds,
               v.last_seen_date,
               CASE WHEN coalesce(s.active_n, 0) > 0 THEN 'subscriber'
                    WHEN coalesce(s.n, 0) > 0 THEN 'lapsed'
                    ELSE 'registered' END AS reader_status
        FROM raw_readers r
        LEFT JOIN subs s ON r.reader_id = s.reader_id
        LEFT JOIN views v ON r.reader_id = v.reader_id
    )
    SELECT reader_key, reader_id, email_domain, signup_date, acquisition_channel, country, age_band,
           marketing_opt_in, reader_status, subscription_count, active_subscription_count,
           monthly_recurring_revenue_gbp, first_subscription_date, last_subscription_activity_date,
           lifetime_pageviews, lifetime_engaged_seconds, last_seen_date,
           CAST(lifetime_engaged_seconds AS DOUBLE) / nullif(CAST(lifetime_pageviews AS DOUBLE), 0)
               AS avg_lifetime_engaged_seconds
    FROM revenue
),
rpt_daily_content_performance AS (
    WITH v AS (
        SELECT CAST(p.viewed_at AS DATE) AS report_date, a.section, a.primary_channel, a.is_premium,
               count(*) AS pageviews, count(DISTINCT p.reader_id) AS unique_readers,
               count(DISTINCT p.session_id) AS sessions, sum(p.engaged_seconds) AS engaged_seconds,
               sum(p.ad_impressions) AS delivered_ad_impressions
        FROM raw_pageviews p JOIN raw_articles a ON p.article_id = a.article_id
        GROUP BY 1, 2, 3, 4
    ), s AS (
        SELECT CAST(n.sent_at AS DATE) AS report_date, a.section, a.primary_channel, a.is_premium,
               count(*) AS newsletter_sends,
               count(*) FILTER (WHERE n.send_status = 'sent') AS delivered_newsletter_sends,
               count(*) FILTER (WHERE n.opened_at IS NOT NULL) AS newsletter_opens,
               count(*) FILTER (WHERE n.clicked_at IS NOT NULL) AS newsletter_clicks
        FROM raw_newsletter_sends n JOIN raw_articles a ON n.article_id = a.article_id
        GROUP BY 1, 2, 3, 4
    ), w AS (
        SELECT CAST(e.event_at AS DATE) AS report_date, a.section, a.primary_channel, a.is_premium,
               count(*) AS paywall_events,
               count(*) FILTER (WHERE e.event_type = 'paywall_view') AS paywall_views,
               count(*) FILTER (WHERE e.conversion_status IN ('converted', 'trial_started')) AS paywall_conversions,
               sum(CAST(CAST(e.revenue_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS revenue
        FROM raw_paywall_events e JOIN raw_articles a ON e.article_id = a.article_id
        GROUP BY 1, 2, 3, 4
    ), vs AS (
        SELECT coalesce(v.report_date, s.report_date) AS report_date,
               coalesce(v.section, s.section) AS section,
               coalesce(v.primary_channel, s.primary_channel) AS primary_channel,
               coalesce(v.is_premium, s.is_premium) AS is_premium,
               v.pageviews, v.unique_readers, v.sessions, v.engaged_seconds, v.delivered_ad_impressions,
               s.newsletter_sends, s.delivered_newsletter_sends, s.newsletter_opens, s.newsletter_clicks
        FROM v FULL OUTER JOIN s
          ON v.report_date = s.report_date AND v.section = s.section
         AND v.primary_channel = s.primary_channel AND v.is_premium = s.is_premium
    ), allb AS (
        SELECT coalesce(vs.report_date, w.report_date) AS report_date,
               coalesce(vs.section, w.section) AS section,
               coalesce(vs.primary_channel, w.primary_channel) AS primary_channel,
               coalesce(vs.is_premium, w.is_premium) AS is_premium,
               vs.*  EXCLUDE (report_date, section, primary_channel, is_premium),
               w.paywall_events, w.paywall_views, w.paywall_conversions, w.revenue
        FROM vs FULL OUTER JOIN w
          ON vs.report_date = w.report_date AND vs.section = w.section
         AND vs.primary_channel = w.primary_channel AND vs.is_premium = w.is_premium
    )
    SELECT report_date, section, primary_channel, is_premium,
           CAST(coalesce(pageviews, 0) AS BIGINT) AS pageviews,
           CAST(coalesce(unique_readers, 0) AS BIGINT) AS unique_readers,
           CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
           CAST(coalesce(engaged_seconds, 0) AS BIGINT) AS engaged_seconds,
           CAST(coalesce(delivered_ad_impressions, 0) AS BIGINT) AS delivered_ad_impressions,
           CAST(coalesce(newsletter_sends, 0) AS BIGINT) AS newsletter_sends,
           CAST(coalesce(delivered_newsletter_sends, 0) AS BIGINT) AS delivered_newsletter_sends,
           CAST(coalesce(newsletter_opens, 0) AS BIGINT) AS newsletter_opens,
           CAST(coalesce(newsletter_clicks, 0) AS BIGINT) AS newsletter_clicks,
           CAST(coalesce(paywall_events, 0) AS BIGINT) AS paywall_events,
           CAST(coalesce(paywall_views, 0) AS BIGINT) AS paywall_views,
           CAST(coalesce(paywall_conversions, 0) AS BIGINT) AS paywall_conversions,
           CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS paywall_conversion_revenue_gbp,
           CAST(engaged_seconds AS DOUBLE) / nullif(CAST(pageviews AS DOUBLE), 0) AS avg_engaged_seconds,
           CAST(newsletter_opens AS DOUBLE) / nullif(CAST(delivered_newsletter_sends AS DOUBLE), 0) AS newsletter_open_rate,
           CAST(newsletter_clicks AS DOUBLE) / nullif(CAST(delivered_newsletter_sends AS DOUBLE), 0) AS newsletter_click_rate,
           CAST(paywall_conversions AS DOUBLE) / nullif(CAST(paywall_views AS DOUBLE), 0) AS paywall_conversion_rate
    FROM allb
),
rpt_reader_acquisition_funnel AS (
    WITH dim AS (
        WITH subs AS (
            SELECT reader_id, count(*) AS n,
                   count(*) FILTER (WHERE status = 'active') AS active_n,
                   sum(CAST(CAST(monthly_price_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS mrr,
                   min(started_at) AS first_subscription_date,
                   max(coalesce(ended_at, DATE '2025-06-01')) AS last_subscription_activity_date
            FROM raw_subscriptions GROUP BY reader_id
        ), views AS (
            SELECT reader_id, count(*) AS n, sum(engaged_seconds) AS seconds,
                   CAST(max(viewed_at) AS DATE) AS last_seen_date
            FROM raw_pageviews GROUP BY reader_id
        )
        SELECT r.reader_id, md5(CAST(r.reader_id AS VARCHAR)) AS reader_key, r.email_domain, r.signup_date,
               r.acquisition_channel, r.country, r.age_band, r.marketing_opt_in,
               CAST(coalesce(s.n, 0) AS BIGINT) AS subscription_count,
               CAST(coalesce(s.active_n, 0) AS BIGINT) AS active_subscription_count,
               CAST(coalesce(s.mrr, 0) AS DECIMAL(28,2)) AS monthly_recurring_revenue_gbp,
               s.first_subscription_date, s.last_subscription_activity_date,
               CAST(coalesce(v.n, 0) AS BIGINT) AS lifetime_pageviews,
               CAST(coalesce(v.seconds, 0) AS BIGINT) AS lifetime_engaged_seconds,
               v.last_seen_date,
               CASE WHEN coalesce(s.active_n, 0) > 0 THEN 'subscriber'
                    WHEN coalesce(s.n, 0) > 0 THEN 'lapsed'
                    ELSE 'registered' END AS reader_status
        FROM raw_readers r
        LEFT JOIN subs s ON r.reader_id = s.reader_id
        LEFT JOIN views v ON r.reader_id = v.reader_id
    ), paywall AS (
        SELECT reader_id, count(*) AS events,
               count(*) FILTER (WHERE event_type = 'paywall_view') AS views,
               count(*) FILTER (WHERE conversion_status IN ('converted', 'trial_started')) AS conversions,
               sum(CAST(CAST(revenue_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))) AS revenue
        FROM raw_paywall_events GROUP BY reader_id
    ), cohort AS (
        SELECT d.signup_date AS signup_cohort_date, d.acquisition_channel, d.country, d.age_band,
               count(*) AS registered_readers,
               count(*) FILTER (WHERE d.marketing_opt_in) AS marketing_opt_in_readers,
               count(*) FILTER (WHERE d.reader_status = 'subscriber') AS subscriber_readers,
               count(*) FILTER (WHERE d.reader_status = 'lapsed') AS lapsed_readers,
               sum(d.subscription_count) AS subscriptions_started,
               sum(d.active_subscription_count) AS active_subscriptions,
               sum(d.monthly_recurring_revenue_gbp) AS monthly_recurring_revenue_gbp,
               coalesce(sum(p.events), 0) AS paywall_events,
               coalesce(sum(p.views), 0) AS paywall_views,
               coalesce(sum(p.conversions), 0) AS paywall_conversions,
               coalesce(sum(p.revenue), 0) AS paywall_conversion_revenue_gbp
        FROM dim d LEFT JOIN paywall p ON d.reader_id = p.reader_id
        GROUP BY 1, 2, 3, 4
    )
    SELECT signup_cohort_date, acquisition_channel, country, age_band,
           CAST(registered_readers AS BIGINT) AS registered_readers,
           CAST(marketing_opt_in_readers AS BIGINT) AS marketing_opt_in_readers,
           CAST(subscriber_readers AS BIGINT) AS subscriber_readers,
           CAST(lapsed_readers AS BIGINT) AS lapsed_readers,
           CAST(subscriptions_started AS BIGINT) AS subscriptions_started,
           CAST(active_subscriptions AS BIGINT) AS active_subscriptions,
           CAST(monthly_recurring_revenue_gbp AS DECIMAL(28,2)) AS monthly_recurring_revenue_gbp,
           CAST(paywall_events AS BIGINT) AS paywall_events,
           CAST(paywall_views AS BIGINT) AS paywall_views,
           CAST(paywall_conversions AS BIGINT) AS paywall_conversions,
           CAST(paywall_conversion_revenue_gbp AS DECIMAL(28,2)) AS paywall_conversion_revenue_gbp,
           CAST(subscriber_readers AS DOUBLE) / nullif(CAST(registered_readers AS DOUBLE), 0)
               AS subscriber_conversion_rate,
           CAST(paywall_conversions AS DOUBLE) / nullif(CAST(paywall_views AS DOUBLE), 0)
               AS paywall_conversion_rate
    FROM cohort
),
rpt_ad_campaign_performance AS (
    WITH delivery AS (
        SELECT c.campaign_id, count(DISTINCT p.pageview_id) AS campaign_pageviews,
               sum(p.ad_impressions) AS delivered_impressions
        FROM raw_ad_campaigns c
        LEFT JOIN raw_pageviews p
          ON c.article_id = p.article_id
         AND CAST(p.viewed_at AS DATE) BETWEEN c.flight_start_date AND c.flight_end_date
        GROUP BY c.campaign_id
    )
    SELECT md5(CAST(c.campaign_id AS VARCHAR)) AS campaign_key, c.campaign_id, c.campaign_name,
           c.advertiser_category, c.article_id, md5(CAST(a.article_id AS VARCHAR)) AS article_key,
           a.section, a.primary_channel, c.flight_start_date, c.flight_end_date,
           CAST(CAST(c.spend_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS booked_spend_gbp,
           c.booked_impressions,
           CAST(coalesce(d.campaign_pageviews, 0) AS BIGINT) AS campaign_pageviews,
           CAST(coalesce(d.delivered_impressions, 0) AS BIGINT) AS delivered_impressions,
           CAST(coalesce(d.delivered_impressions, 0) AS DOUBLE) / nullif(CAST(c.booked_impressions AS DOUBLE), 0) AS delivery_rate,
           CAST(CAST(CAST(c.spend_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) * 1000 AS DOUBLE)
               / nullif(CAST(c.booked_impressions AS DOUBLE), 0) AS booked_cpm_gbp,
           CAST(CAST(CAST(c.spend_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) * 1000 AS DOUBLE)
               / nullif(CAST(coalesce(d.delivered_impressions, 0) AS DOUBLE), 0) AS delivered_cpm_gbp
    FROM raw_ad_campaigns c
    JOIN raw_articles a ON c.article_id = a.article_id
    LEFT JOIN delivery d ON c.campaign_id = d.campaign_id
),
rpt_subscription_revenue_daily AS (
    WITH dates AS (
        SELECT started_at AS report_date FROM raw_subscriptions WHERE started_at IS NOT NULL
        UNION
        SELECT ended_at FROM raw_subscriptions WHERE ended_at IS NOT NULL
    ), daily AS (
        SELECT d.report_date, s.plan_name, s.billing_period, s.status,
               count(*) FILTER (WHERE s.started_at = d.report_date) AS subscription_starts,
               count(*) FILTER (WHERE s.ended_at = d.report_date) AS subscription_cancellations,
               count(*) FILTER (WHERE s.status = 'active') AS active_subscriptions,
               count(*) FILTER (WHERE s.status = 'trial') AS trial_subscriptions,
               sum(CASE WHEN s.status IN ('active', 'trial')
                        THEN CAST(CAST(s.monthly_price_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
                        ELSE 0 END) AS mrr
        FROM dates d
        JOIN raw_subscriptions s
          ON s.started_at <= d.report_date
         AND coalesce(s.ended_at, DATE '9999-12-31') >= d.report_date
        GROUP BY 1, 2, 3, 4
    )
    SELECT report_date, plan_name, billing_period, status,
           CAST(subscription_starts AS BIGINT) AS subscription_starts,
           CAST(subscription_cancellations AS BIGINT) AS subscription_cancellations,
           CAST(active_subscriptions AS BIGINT) AS active_subscriptions,
           CAST(trial_subscriptions AS BIGINT) AS trial_subscriptions,
           CAST(mrr AS DECIMAL(28,2)) AS monthly_recurring_revenue_gbp,
           CAST(sum(mrr) OVER (PARTITION BY report_date) AS DECIMAL(28,2)) AS total_monthly_recurring_revenue_gbp
    FROM daily
),
time_spine_daily AS (
    SELECT CAST(g.d AS DATE) AS date_day
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS g(d)
),
tests AS (
SELECT 'stg_articles' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_articles WHERE article_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_articles' AS model, CAST('article_key' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_articles WHERE article_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_articles' AS model, CAST('section' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_articles WHERE section IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_articles' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT article_id FROM stg_articles WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_articles' AS model, CAST('article_key' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT article_key FROM stg_articles WHERE article_key IS NOT NULL GROUP BY article_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_articles' AS model, CAST('section' AS VARCHAR) AS column_name, 'accepted_values' AS test, CAST((SELECT count(DISTINCT section) FROM stg_articles WHERE section IS NOT NULL AND section NOT IN ('News', 'Culture', 'Business', 'Sports', 'Media', 'Entertainment')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_articles' AS model, CAST('primary_channel' AS VARCHAR) AS column_name, 'accepted_values' AS test, CAST((SELECT count(DISTINCT primary_channel) FROM stg_articles WHERE primary_channel IS NOT NULL AND primary_channel NOT IN ('search', 'social', 'newsletter')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_readers' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_readers WHERE reader_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_readers' AS model, CAST('reader_key' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_readers WHERE reader_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_readers' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT reader_id FROM stg_readers WHERE reader_id IS NOT NULL GROUP BY reader_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_readers' AS model, CAST('reader_key' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT reader_key FROM stg_readers WHERE reader_key IS NOT NULL GROUP BY reader_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_readers' AS model, CAST('acquisition_channel' AS VARCHAR) AS column_name, 'accepted_values' AS test, CAST((SELECT count(DISTINCT acquisition_channel) FROM stg_readers WHERE acquisition_channel IS NOT NULL AND acquisition_channel NOT IN ('newsletter', 'search', 'social', 'referral')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_pageviews' AS model, CAST('pageview_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_pageviews WHERE pageview_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_pageviews' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_pageviews WHERE article_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_pageviews' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_pageviews WHERE reader_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_pageviews' AS model, CAST('pageview_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT pageview_id FROM stg_pageviews WHERE pageview_id IS NOT NULL GROUP BY pageview_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_pageviews' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'relationships' AS test, CAST((SELECT count(*) FROM stg_pageviews ch WHERE ch.article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_articles p WHERE p.article_id = ch.article_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_pageviews' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'relationships' AS test, CAST((SELECT count(*) FROM stg_pageviews ch WHERE ch.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_readers p WHERE p.reader_id = ch.reader_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_subscriptions' AS model, CAST('subscription_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_subscriptions WHERE subscription_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_subscriptions' AS model, CAST('subscription_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT subscription_id FROM stg_subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_subscriptions' AS model, CAST('status' AS VARCHAR) AS column_name, 'accepted_values' AS test, CAST((SELECT count(DISTINCT status) FROM stg_subscriptions WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'trial')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_subscriptions' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'relationships' AS test, CAST((SELECT count(*) FROM stg_subscriptions ch WHERE ch.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_readers p WHERE p.reader_id = ch.reader_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_subscriptions' AS model, CAST('monthly_price_gbp' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM stg_subscriptions WHERE monthly_price_gbp < 0 OR monthly_price_gbp > 100) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_ad_campaigns' AS model, CAST('campaign_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_ad_campaigns WHERE campaign_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_ad_campaigns' AS model, CAST('campaign_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT campaign_id FROM stg_ad_campaigns WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_ad_campaigns' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'relationships' AS test, CAST((SELECT count(*) FROM stg_ad_campaigns ch WHERE ch.article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_articles p WHERE p.article_id = ch.article_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_newsletter_sends' AS model, CAST('send_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_newsletter_sends WHERE send_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_newsletter_sends' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_newsletter_sends WHERE article_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_newsletter_sends' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_newsletter_sends WHERE reader_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_newsletter_sends' AS model, CAST('send_status' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_newsletter_sends WHERE send_status IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_newsletter_sends' AS model, CAST('send_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT send_id FROM stg_newsletter_sends WHERE send_id IS NOT NULL GROUP BY send_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_newsletter_sends' AS model, CAST('send_status' AS VARCHAR) AS column_name, 'accepted_values' AS test, CAST((SELECT count(DISTINCT send_status) FROM stg_newsletter_sends WHERE send_status IS NOT NULL AND send_status NOT IN ('sent', 'bounced')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_newsletter_sends' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'relationships' AS test, CAST((SELECT count(*) FROM stg_newsletter_sends ch WHERE ch.article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_articles p WHERE p.article_id = ch.article_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_newsletter_sends' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'relationships' AS test, CAST((SELECT count(*) FROM stg_newsletter_sends ch WHERE ch.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_readers p WHERE p.reader_id = ch.reader_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('paywall_event_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_paywall_events WHERE paywall_event_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_paywall_events WHERE article_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_paywall_events WHERE reader_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('event_type' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_paywall_events WHERE event_type IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('conversion_status' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM stg_paywall_events WHERE conversion_status IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('paywall_event_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT paywall_event_id FROM stg_paywall_events WHERE paywall_event_id IS NOT NULL GROUP BY paywall_event_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('event_type' AS VARCHAR) AS column_name, 'accepted_values' AS test, CAST((SELECT count(DISTINCT event_type) FROM stg_paywall_events WHERE event_type IS NOT NULL AND event_type NOT IN ('paywall_view', 'meter_limit')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('conversion_status' AS VARCHAR) AS column_name, 'accepted_values' AS test, CAST((SELECT count(DISTINCT conversion_status) FROM stg_paywall_events WHERE conversion_status IS NOT NULL AND conversion_status NOT IN ('viewed', 'converted', 'dismissed', 'trial_started')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'relationships' AS test, CAST((SELECT count(*) FROM stg_paywall_events ch WHERE ch.article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_articles p WHERE p.article_id = ch.article_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'relationships' AS test, CAST((SELECT count(*) FROM stg_paywall_events ch WHERE ch.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_readers p WHERE p.reader_id = ch.reader_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_paywall_events' AS model, CAST('revenue_gbp' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM stg_paywall_events WHERE revenue_gbp < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'int_article_engagement' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM int_article_engagement WHERE article_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'int_article_engagement' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT article_id FROM int_article_engagement WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'int_reader_revenue' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM int_reader_revenue WHERE reader_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'int_reader_revenue' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT reader_id FROM int_reader_revenue WHERE reader_id IS NOT NULL GROUP BY reader_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'time_spine_daily' AS model, CAST('date_day' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM time_spine_daily WHERE date_day IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'time_spine_daily' AS model, CAST('date_day' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT date_day FROM time_spine_daily WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_article_performance' AS model, CAST('article_key' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM fct_article_performance WHERE article_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_article_performance' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM fct_article_performance WHERE article_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_article_performance' AS model, CAST('section' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM fct_article_performance WHERE section IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_article_performance' AS model, CAST('article_key' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT article_key FROM fct_article_performance WHERE article_key IS NOT NULL GROUP BY article_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_article_performance' AS model, CAST('article_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT article_id FROM fct_article_performance WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_article_performance' AS model, CAST('booked_ad_revenue_gbp' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM fct_article_performance WHERE booked_ad_revenue_gbp < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_readers' AS model, CAST('reader_key' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM dim_readers WHERE reader_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_readers' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM dim_readers WHERE reader_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_readers' AS model, CAST('reader_key' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT reader_key FROM dim_readers WHERE reader_key IS NOT NULL GROUP BY reader_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_readers' AS model, CAST('reader_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT reader_id FROM dim_readers WHERE reader_id IS NOT NULL GROUP BY reader_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_readers' AS model, CAST('reader_status' AS VARCHAR) AS column_name, 'accepted_values' AS test, CAST((SELECT count(DISTINCT reader_status) FROM dim_readers WHERE reader_status IS NOT NULL AND reader_status NOT IN ('subscriber', 'lapsed', 'registered')) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_daily_content_performance' AS model, CAST('report_date' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_daily_content_performance WHERE report_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_daily_content_performance' AS model, CAST('section' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_daily_content_performance WHERE section IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_daily_content_performance' AS model, CAST('primary_channel' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_daily_content_performance WHERE primary_channel IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_daily_content_performance' AS model, CAST('is_premium' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_daily_content_performance WHERE is_premium IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_daily_content_performance' AS model, CAST('pageviews' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_daily_content_performance WHERE pageviews < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_daily_content_performance' AS model, CAST('delivered_ad_impressions' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_daily_content_performance WHERE delivered_ad_impressions < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_daily_content_performance' AS model, CAST('newsletter_sends' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_daily_content_performance WHERE newsletter_sends < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_daily_content_performance' AS model, CAST('paywall_events' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_daily_content_performance WHERE paywall_events < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_daily_content_performance' AS model, CAST('paywall_conversion_revenue_gbp' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_daily_content_performance WHERE paywall_conversion_revenue_gbp < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_daily_content_performance' AS model, CAST('report_date,section,primary_channel,is_premium' AS VARCHAR) AS column_name, 'unique_combination_of_columns' AS test, CAST((SELECT count(*) FROM (SELECT report_date, section, primary_channel, is_premium FROM rpt_daily_content_performance GROUP BY report_date, section, primary_channel, is_premium HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model, CAST('signup_cohort_date' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_reader_acquisition_funnel WHERE signup_cohort_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model, CAST('acquisition_channel' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_reader_acquisition_funnel WHERE acquisition_channel IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model, CAST('country' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_reader_acquisition_funnel WHERE country IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model, CAST('age_band' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_reader_acquisition_funnel WHERE age_band IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model, CAST('registered_readers' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_reader_acquisition_funnel WHERE registered_readers < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model, CAST('subscriber_readers' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_reader_acquisition_funnel WHERE subscriber_readers < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model, CAST('subscriptions_started' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_reader_acquisition_funnel WHERE subscriptions_started < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model, CAST('monthly_recurring_revenue_gbp' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_reader_acquisition_funnel WHERE monthly_recurring_revenue_gbp < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model, CAST('paywall_conversion_revenue_gbp' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_reader_acquisition_funnel WHERE paywall_conversion_revenue_gbp < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model, CAST('signup_cohort_date,acquisition_channel,country,age_band' AS VARCHAR) AS column_name, 'unique_combination_of_columns' AS test, CAST((SELECT count(*) FROM (SELECT signup_cohort_date, acquisition_channel, country, age_band FROM rpt_reader_acquisition_funnel GROUP BY signup_cohort_date, acquisition_channel, country, age_band HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_ad_campaign_performance' AS model, CAST('campaign_key' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_ad_campaign_performance WHERE campaign_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_ad_campaign_performance' AS model, CAST('campaign_id' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_ad_campaign_performance WHERE campaign_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_ad_campaign_performance' AS model, CAST('campaign_name' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_ad_campaign_performance WHERE campaign_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_ad_campaign_performance' AS model, CAST('campaign_key' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT campaign_key FROM rpt_ad_campaign_performance WHERE campaign_key IS NOT NULL GROUP BY campaign_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_ad_campaign_performance' AS model, CAST('campaign_id' AS VARCHAR) AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT campaign_id FROM rpt_ad_campaign_performance WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_ad_campaign_performance' AS model, CAST('booked_spend_gbp' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_ad_campaign_performance WHERE booked_spend_gbp < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_ad_campaign_performance' AS model, CAST('booked_impressions' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_ad_campaign_performance WHERE booked_impressions < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_ad_campaign_performance' AS model, CAST('delivered_impressions' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_ad_campaign_performance WHERE delivered_impressions < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('report_date' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_subscription_revenue_daily WHERE report_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('plan_name' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_subscription_revenue_daily WHERE plan_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('billing_period' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_subscription_revenue_daily WHERE billing_period IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('status' AS VARCHAR) AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM rpt_subscription_revenue_daily WHERE status IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('status' AS VARCHAR) AS column_name, 'accepted_values' AS test, CAST((SELECT count(DISTINCT status) FROM rpt_subscription_revenue_daily WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'trial')) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('subscription_starts' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_subscription_revenue_daily WHERE subscription_starts < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('subscription_cancellations' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_subscription_revenue_daily WHERE subscription_cancellations < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('active_subscriptions' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_subscription_revenue_daily WHERE active_subscriptions < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('trial_subscriptions' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_subscription_revenue_daily WHERE trial_subscriptions < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('monthly_recurring_revenue_gbp' AS VARCHAR) AS column_name, 'expect_column_values_to_be_between' AS test, CAST((SELECT count(*) FROM rpt_subscription_revenue_daily WHERE monthly_recurring_revenue_gbp < 0) AS BIGINT) AS failures
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model, CAST('report_date,plan_name,billing_period,status' AS VARCHAR) AS column_name, 'unique_combination_of_columns' AS test, CAST((SELECT count(*) FROM (SELECT report_date, plan_name, billing_period, status FROM rpt_subscription_revenue_daily GROUP BY report_date, plan_name, billing_period, status HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_article_performance' AS model, CAST(NULL AS VARCHAR) AS column_name, 'assert_non_negative_revenue' AS test, CAST((SELECT count(*) FROM fct_article_performance WHERE booked_ad_revenue_gbp < 0) AS BIGINT) AS failures
),
models(model) AS (VALUES ('stg_articles'), ('stg_readers'), ('stg_pageviews'), ('stg_subscriptions'), ('stg_ad_campaigns'), ('stg_newsletter_sends'), ('stg_paywall_events'), ('int_article_engagement'), ('int_reader_revenue'), ('fct_article_performance'), ('dim_readers'), ('rpt_daily_content_performance'), ('rpt_reader_acquisition_funnel'), ('rpt_ad_campaign_performance'), ('rpt_subscription_revenue_daily'), ('time_spine_daily')),
per_model AS (
    SELECT m.model, CAST(count(t.test) FILTER (WHERE t.failures > 0) AS BIGINT) AS failed
    FROM models m LEFT JOIN tests t ON t.model = m.model GROUP BY m.model
)
SELECT 'stg_articles' AS model,
       CASE WHEN TRUE THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN TRUE THEN (SELECT CAST(count(*) AS BIGINT) FROM stg_articles) END AS row_count,
       CASE WHEN TRUE THEN (SELECT failed FROM per_model WHERE model = 'stg_articles') END AS failed_tests
UNION ALL
SELECT 'stg_readers' AS model,
       CASE WHEN TRUE THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN TRUE THEN (SELECT CAST(count(*) AS BIGINT) FROM stg_readers) END AS row_count,
       CASE WHEN TRUE THEN (SELECT failed FROM per_model WHERE model = 'stg_readers') END AS failed_tests
UNION ALL
SELECT 'stg_pageviews' AS model,
       CASE WHEN TRUE THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN TRUE THEN (SELECT CAST(count(*) AS BIGINT) FROM stg_pageviews) END AS row_count,
       CASE WHEN TRUE THEN (SELECT failed FROM per_model WHERE model = 'stg_pageviews') END AS failed_tests
UNION ALL
SELECT 'stg_subscriptions' AS model,
       CASE WHEN TRUE THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN TRUE THEN (SELECT CAST(count(*) AS BIGINT) FROM stg_subscriptions) END AS row_count,
       CASE WHEN TRUE THEN (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') END AS failed_tests
UNION ALL
SELECT 'stg_ad_campaigns' AS model,
       CASE WHEN TRUE THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN TRUE THEN (SELECT CAST(count(*) AS BIGINT) FROM stg_ad_campaigns) END AS row_count,
       CASE WHEN TRUE THEN (SELECT failed FROM per_model WHERE model = 'stg_ad_campaigns') END AS failed_tests
UNION ALL
SELECT 'stg_newsletter_sends' AS model,
       CASE WHEN TRUE THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN TRUE THEN (SELECT CAST(count(*) AS BIGINT) FROM stg_newsletter_sends) END AS row_count,
       CASE WHEN TRUE THEN (SELECT failed FROM per_model WHERE model = 'stg_newsletter_sends') END AS failed_tests
UNION ALL
SELECT 'stg_paywall_events' AS model,
       CASE WHEN TRUE THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN TRUE THEN (SELECT CAST(count(*) AS BIGINT) FROM stg_paywall_events) END AS row_count,
       CASE WHEN TRUE THEN (SELECT failed FROM per_model WHERE model = 'stg_paywall_events') END AS failed_tests
UNION ALL
SELECT 'int_article_engagement' AS model,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_ad_campaigns') = 0)) THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_ad_campaigns') = 0)) THEN (SELECT CAST(count(*) AS BIGINT) FROM int_article_engagement) END AS row_count,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_ad_campaigns') = 0)) THEN (SELECT failed FROM per_model WHERE model = 'int_article_engagement') END AS failed_tests
UNION ALL
SELECT 'int_reader_revenue' AS model,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) THEN (SELECT CAST(count(*) AS BIGINT) FROM int_reader_revenue) END AS row_count,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) THEN (SELECT failed FROM per_model WHERE model = 'int_reader_revenue') END AS failed_tests
UNION ALL
SELECT 'fct_article_performance' AS model,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_articles') = 0) AND (((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_ad_campaigns') = 0)) AND (SELECT failed FROM per_model WHERE model = 'int_article_engagement') = 0)) THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_articles') = 0) AND (((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_ad_campaigns') = 0)) AND (SELECT failed FROM per_model WHERE model = 'int_article_engagement') = 0)) THEN (SELECT CAST(count(*) AS BIGINT) FROM fct_article_performance) END AS row_count,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_articles') = 0) AND (((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_ad_campaigns') = 0)) AND (SELECT failed FROM per_model WHERE model = 'int_article_engagement') = 0)) THEN (SELECT failed FROM per_model WHERE model = 'fct_article_performance') END AS failed_tests
UNION ALL
SELECT 'dim_readers' AS model,
       CASE WHEN ((((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) AND (SELECT failed FROM per_model WHERE model = 'int_reader_revenue') = 0)) THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN ((((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) AND (SELECT failed FROM per_model WHERE model = 'int_reader_revenue') = 0)) THEN (SELECT CAST(count(*) AS BIGINT) FROM dim_readers) END AS row_count,
       CASE WHEN ((((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) AND (SELECT failed FROM per_model WHERE model = 'int_reader_revenue') = 0)) THEN (SELECT failed FROM per_model WHERE model = 'dim_readers') END AS failed_tests
UNION ALL
SELECT 'rpt_daily_content_performance' AS model,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_articles') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_newsletter_sends') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_paywall_events') = 0)) THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_articles') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_newsletter_sends') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_paywall_events') = 0)) THEN (SELECT CAST(count(*) AS BIGINT) FROM rpt_daily_content_performance) END AS row_count,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_articles') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_newsletter_sends') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_paywall_events') = 0)) THEN (SELECT failed FROM per_model WHERE model = 'rpt_daily_content_performance') END AS failed_tests
UNION ALL
SELECT 'rpt_reader_acquisition_funnel' AS model,
       CASE WHEN ((((((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) AND (SELECT failed FROM per_model WHERE model = 'int_reader_revenue') = 0)) AND (SELECT failed FROM per_model WHERE model = 'dim_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_paywall_events') = 0)) THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN ((((((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) AND (SELECT failed FROM per_model WHERE model = 'int_reader_revenue') = 0)) AND (SELECT failed FROM per_model WHERE model = 'dim_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_paywall_events') = 0)) THEN (SELECT CAST(count(*) AS BIGINT) FROM rpt_reader_acquisition_funnel) END AS row_count,
       CASE WHEN ((((((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) AND (SELECT failed FROM per_model WHERE model = 'int_reader_revenue') = 0)) AND (SELECT failed FROM per_model WHERE model = 'dim_readers') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_paywall_events') = 0)) THEN (SELECT failed FROM per_model WHERE model = 'rpt_reader_acquisition_funnel') END AS failed_tests
UNION ALL
SELECT 'rpt_ad_campaign_performance' AS model,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_ad_campaigns') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_articles') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_ad_campaigns') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_articles') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) THEN (SELECT CAST(count(*) AS BIGINT) FROM rpt_ad_campaign_performance) END AS row_count,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_ad_campaigns') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_articles') = 0) AND (TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_pageviews') = 0)) THEN (SELECT failed FROM per_model WHERE model = 'rpt_ad_campaign_performance') END AS failed_tests
UNION ALL
SELECT 'rpt_subscription_revenue_daily' AS model,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0)) THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0)) THEN (SELECT CAST(count(*) AS BIGINT) FROM rpt_subscription_revenue_daily) END AS row_count,
       CASE WHEN ((TRUE AND (SELECT failed FROM per_model WHERE model = 'stg_subscriptions') = 0)) THEN (SELECT failed FROM per_model WHERE model = 'rpt_subscription_revenue_daily') END AS failed_tests
UNION ALL
SELECT 'time_spine_daily' AS model,
       CASE WHEN TRUE THEN 'built' ELSE 'skipped' END AS status,
       CASE WHEN TRUE THEN (SELECT CAST(count(*) AS BIGINT) FROM time_spine_daily) END AS row_count,
       CASE WHEN TRUE THEN (SELECT failed FROM per_model WHERE model = 'time_spine_daily') END AS failed_tests
