-- Article dashboard: content report by day, section and channel beside articles published.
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
fct AS (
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
)
, a AS (
    SELECT report_date, section, primary_channel, CAST(sum(pageviews) AS BIGINT) AS pageviews,
           CAST(sum(engaged_seconds) AS DOUBLE) / nullif(CAST(sum(pageviews) AS DOUBLE), 0) AS avg_engaged_seconds,
           CAST(sum(newsletter_opens) AS DOUBLE) / nullif(CAST(sum(delivered_newsletter_sends) AS DOUBLE), 0) AS newsletter_open_rate,
           CAST(sum(newsletter_clicks) AS DOUBLE) / nullif(CAST(sum(delivered_newsletter_sends) AS DOUBLE), 0) AS newsletter_click_rate,
           CAST(sum(paywall_conversions) AS DOUBLE) / nullif(CAST(sum(paywall_views) AS DOUBLE), 0) AS paywall_conversion_rate
    FROM content GROUP BY 1, 2, 3
), b AS (
    SELECT CAST(published_at AS DATE) AS report_date, section, primary_channel,
           count(*) AS articles_published
    FROM fct GROUP BY 1, 2, 3
)
SELECT coalesce(a.report_date, b.report_date) AS report_date, coalesce(a.section, b.section) AS section,
       coalesce(a.primary_channel, b.primary_channel) AS primary_channel,
       a.pageviews, a.avg_engaged_seconds, a.newsletter_open_rate, a.newsletter_click_rate,
       a.paywall_conversion_rate, CAST(b.articles_published AS BIGINT) AS articles_published
FROM a FULL OUTER JOIN b
  ON a.report_date IS NOT DISTINCT FROM b.report_date AND a.section IS NOT DISTINCT FROM b.section
 AND a.primary_channel IS NOT DISTINCT FROM b.primary_channel
