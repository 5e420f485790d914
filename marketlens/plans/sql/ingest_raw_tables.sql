-- Rows read and written per raw table (ingest keeps every row).
SELECT 'order_headers' AS table_name, COUNT(*)::BIGINT AS rows_read, COUNT(*)::BIGINT AS rows_written FROM order_headers
UNION ALL SELECT 'order_items', COUNT(*), COUNT(*) FROM order_items
UNION ALL SELECT 'customers', COUNT(*), COUNT(*) FROM customers
UNION ALL SELECT 'sellers', COUNT(*), COUNT(*) FROM sellers
UNION ALL SELECT 'products', COUNT(*), COUNT(*) FROM products
UNION ALL SELECT 'category_translation', COUNT(*), COUNT(*) FROM category_translation
UNION ALL SELECT 'order_reviews', COUNT(*), COUNT(*) FROM order_reviews
UNION ALL SELECT 'order_payments', COUNT(*), COUNT(*) FROM order_payments
UNION ALL SELECT 'geolocation', COUNT(*), COUNT(*) FROM geolocation
UNION ALL SELECT 'order_updates', COUNT(*), COUNT(*) FROM order_updates
