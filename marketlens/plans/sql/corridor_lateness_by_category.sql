-- Late-delivery share per corridor and English product category.
WITH d AS (
    SELECT s.seller_state, c.customer_state, t.product_category_name_english AS category,
           DATEDIFF('day', o.order_delivered_customer_date::DATE, o.order_estimated_delivery_date::DATE) AS early_late
    FROM order_headers o
    JOIN customers c ON o.customer_id = c.customer_id
    JOIN order_items i ON o.order_id = i.order_id
    JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p ON i.product_id = p.product_id
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
    WHERE o.order_status = 'delivered'
      AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT seller_state || ' → ' || customer_state AS corridor, category, COUNT(*)::BIGINT AS deliveries,
       COUNT(*) FILTER (WHERE early_late < 0)::BIGINT AS late_deliveries,
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE early_late < 0) / COUNT(*), 2) AS late_rate_pct
FROM d GROUP BY seller_state, customer_state, category
