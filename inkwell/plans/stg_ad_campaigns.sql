-- Staging view of raw_ad_campaigns: MD5 key second, spend in pounds at two decimals.
SELECT campaign_id, md5(CAST(campaign_id AS VARCHAR)) AS campaign_key, article_id, campaign_name,
       advertiser_category, flight_start_date, flight_end_date,
       CAST(CAST(spend_pence AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS spend_gbp,
       booked_impressions
FROM raw_ad_campaigns
