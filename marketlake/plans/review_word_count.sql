WITH r AS (SELECT DISTINCT ON (review_id) * FROM order_reviews WHERE content IS NOT NULL),
w AS (SELECT unnest(string_split(regexp_replace(content, '\s+$', ''), ' ')) AS word FROM r)
SELECT word, count(*) AS n FROM w WHERE word != '' GROUP BY word
