-- Article metrics per author.
WITH fct AS (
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
SELECT author, count(DISTINCT article_id) AS article_count, CAST(sum(pageviews) AS BIGINT) AS article_pageviews,
       CAST(sum(engaged_seconds) AS BIGINT) AS article_engaged_seconds, CAST(sum(booked_ad_revenue_gbp) AS DECIMAL(28,2)) AS article_booked_ad_revenue_gbp,
       CAST(sum(campaign_count) AS BIGINT) AS article_campaign_count,
       CAST(sum(engaged_seconds) AS DOUBLE) / nullif(CAST(sum(pageviews) AS DOUBLE), 0) AS average_article_engaged_seconds
FROM fct GROUP BY author
