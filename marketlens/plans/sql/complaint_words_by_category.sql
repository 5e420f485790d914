WITH review AS (
  SELECT r.order_id, r.review_score <= 2 AS low, list_distinct(regexp_extract_all(strip_accents(lower(review_comment_message)), '\p{L}+')) AS words
  FROM order_reviews r
),
filed AS (
  SELECT c.category, r.* FROM review r JOIN (
    SELECT DISTINCT i.order_id, t.product_category_name_english AS category
    FROM order_items i JOIN products p USING (product_id) JOIN category_translation t USING (product_category_name)
  ) c USING (order_id) WHERE len(words) > 0
),
total AS (SELECT category, avg(low::INT) AS share FROM filed GROUP BY category)
SELECT f.category, f.word, count(*) AS reviews, count(*) FILTER (low) AS low_reviews,
  CASE WHEN any_value(share) > 0 THEN avg(low::INT) / any_value(share) END AS lift
FROM (SELECT category, low, unnest(words) AS word FROM filed) f JOIN total USING (category) GROUP BY f.category, f.word
