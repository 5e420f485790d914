-- Every repeated key value with its number of rows.
SELECT 'orders' AS tableName, order_id AS key_value, COUNT(*)::BIGINT AS cnt FROM order_headers GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL SELECT 'customers', customer_unique_id, COUNT(*) FROM customers GROUP BY customer_unique_id HAVING COUNT(*) > 1
UNION ALL SELECT 'products', product_id, COUNT(*) FROM products GROUP BY product_id HAVING COUNT(*) > 1
