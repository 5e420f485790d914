WITH basket AS (
  SELECT order_id, list(DISTINCT product_id) AS products
  FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id
),
sold AS (SELECT product_id, count(*) AS n FROM (SELECT unnest(products) AS product_id FROM basket) GROUP BY 1),
pair AS (
  SELECT a AS product_a, b AS product_b, count(*) AS baskets
  FROM (SELECT products, unnest(products) AS a FROM basket), unnest(products) AS other(b)
  WHERE a < b GROUP BY ALL
)
SELECT product_a, product_b, baskets, baskets / sa.n AS confidence_a_to_b, baskets / sb.n AS confidence_b_to_a,
  baskets * (SELECT count(*) FROM basket) / (sa.n * sb.n) AS lift
FROM pair JOIN sold sa ON sa.product_id = product_a JOIN sold sb ON sb.product_id = product_b
