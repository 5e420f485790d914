-- Rows in and distinct rows out of each raw table.
SELECT 'order_headers' AS table_name, (SELECT COUNT(*) FROM order_headers)::BIGINT AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers))::BIGINT AS rows_out,
       ((SELECT COUNT(*) FROM order_headers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers)))::BIGINT AS removed
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM customers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)),
       (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))
UNION ALL SELECT 'sellers', (SELECT COUNT(*) FROM sellers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers)),
       (SELECT COUNT(*) FROM sellers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers))
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)),
       (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'category_translation', (SELECT COUNT(*) FROM category_translation), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category_translation)),
       (SELECT COUNT(*) FROM category_translation) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category_translation))
UNION ALL SELECT 'order_reviews', (SELECT COUNT(*) FROM order_reviews), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews)),
       (SELECT COUNT(*) FROM order_reviews) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews))
UNION ALL SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments)),
       (SELECT COUNT(*) FROM order_payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'geolocation', (SELECT COUNT(*) FROM geolocation), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation)),
       (SELECT COUNT(*) FROM geolocation) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation))
UNION ALL SELECT 'order_updates', (SELECT COUNT(*) FROM order_updates), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_updates)),
       (SELECT COUNT(*) FROM order_updates) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_updates))
