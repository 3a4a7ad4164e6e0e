-- Campaign spend and delivered CPM by article author and flight month.
WITH camp AS (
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
SELECT f.author, CAST(date_trunc('month', c.flight_start_date) AS DATE) AS flight_month,
       CAST(sum(c.booked_spend_gbp) AS DECIMAL(28,2)) AS campaign_booked_spend_gbp,
       CAST(sum(c.delivered_impressions) AS BIGINT) AS campaign_delivered_impressions,
       CAST(sum(c.booked_spend_gbp) * 1000 AS DOUBLE) / nullif(CAST(sum(c.delivered_impressions) AS DOUBLE), 0) AS campaign_delivered_cpm_gbp
FROM camp c LEFT JOIN fct f ON c.article_id = f.article_id
GROUP BY 1, 2
