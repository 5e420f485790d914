-- Billable revenue from each seller state to each buyer state, with its share.
WITH f AS (
    SELECT s.seller_state, c.customer_state, COUNT(*) AS lines, COUNT(DISTINCT i.order_id) AS orders,
           SUM(i.price + i.freight_value) AS revenue
    FROM order_items i
    JOIN order_headers o ON i.order_id = o.order_id
    JOIN customers c ON o.customer_id = c.customer_id
    JOIN sellers s ON i.seller_id = s.seller_id
    WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
    GROUP BY 1, 2
)
SELECT seller_state, customer_state, lines::BIGINT AS lines, orders::BIGINT AS orders, revenue::DOUBLE AS revenue,
       (revenue * 100)::DOUBLE / (SUM(revenue) OVER ())::DOUBLE AS revenue_share_pct
FROM f
