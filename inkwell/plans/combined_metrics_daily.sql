-- Metrics of four marts side by side per day; NULL dates form one row.
WITH content AS (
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
funnel AS (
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
camp AS (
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
subs AS (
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
)
, a AS (SELECT report_date AS d, CAST(sum(pageviews) AS BIGINT) AS v FROM content GROUP BY 1),
b AS (SELECT signup_cohort_date AS d, CAST(sum(registered_readers) AS BIGINT) AS v FROM funnel GROUP BY 1),
c AS (SELECT flight_start_date AS d, CAST(sum(booked_spend_gbp) AS DECIMAL(28,2)) AS v FROM camp GROUP BY 1),
e AS (SELECT report_date AS d, CAST(sum(monthly_recurring_revenue_gbp) AS DECIMAL(28,2)) AS v FROM subs GROUP BY 1),
k AS (SELECT d FROM a UNION SELECT d FROM b UNION SELECT d FROM c UNION SELECT d FROM e)
SELECT k.d AS metric_date, a.v AS content_pageviews, b.v AS acquisition_registered_readers,
       c.v AS campaign_booked_spend_gbp, e.v AS subscription_monthly_recurring_revenue_gbp
FROM k
LEFT JOIN a ON k.d IS NOT DISTINCT FROM a.d
LEFT JOIN b ON k.d IS NOT DISTINCT FROM b.d
LEFT JOIN c ON k.d IS NOT DISTINCT FROM c.d
LEFT JOIN e ON k.d IS NOT DISTINCT FROM e.d
