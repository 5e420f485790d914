-- Billable lines, orders and revenue per purchase month and English category.
SELECT DATE_TRUNC('month', o.order_purchase_timestamp)::DATE AS purchase_month,
       t.product_category_name_english AS category,
       COUNT(*)::BIGINT AS lines, COUNT(DISTINCT i.order_id)::BIGINT AS orders,
       SUM(i.price + i.freight_value)::DOUBLE AS revenue
FROM order_items i
JOIN order_headers o ON i.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
