-- Articles as loaded back from their seed CSV: every value as stored, empty text as NULL.
SELECT article_id, nullif(headline, '') AS headline, nullif(section, '') AS section,
       nullif(author, '') AS author, published_at, nullif(primary_channel, '') AS primary_channel,
       word_count, is_premium
FROM raw_articles
