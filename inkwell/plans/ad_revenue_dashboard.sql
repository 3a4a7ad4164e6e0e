-- Ad revenue dashboard by advertiser category and section.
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
)
SELECT advertiser_category, section, count(DISTINCT campaign_id) AS campaigns,
       CAST(sum(booked_spend_gbp) AS DECIMAL(28,2)) AS booked_spend_gbp,
       CAST(sum(booked_impressions) AS BIGINT) AS booked_impressions,
       CAST(sum(delivered_impressions) AS BIGINT) AS delivered_impressions,
       CAST(sum(delivered_impressions) AS DOUBLE) / nullif(CAST(sum(booked_impressions) AS DOUBLE), 0) AS delivery_rate,
       CAST(sum(booked_spend_gbp) * 1000 AS DOUBLE) / nullif(CAST(sum(booked_impressions) AS DOUBLE), 0) AS booked_cpm_gbp,
       CAST(sum(booked_spend_gbp) * 1000 AS DOUBLE) / nullif(CAST(sum(delivered_impressions) AS DOUBLE), 0) AS delivered_cpm_gbp
FROM camp GROUP BY 1, 2
