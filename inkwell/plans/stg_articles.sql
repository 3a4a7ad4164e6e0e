-- Staging view of raw_articles: same rows, MD5 key of the id second.
SELECT article_id, md5(CAST(article_id AS VARCHAR)) AS article_key, headline, section, author,
       published_at, primary_channel, word_count, is_premium
FROM raw_articles
