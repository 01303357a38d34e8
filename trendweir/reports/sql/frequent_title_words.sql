SELECT word, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_words
FROM (SELECT unnest(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS word FROM videos_raw)
GROUP BY word
QUALIFY approx_count * 500 >= total_words
