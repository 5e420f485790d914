-- Row counts of the nine report tables under their labels.
SELECT 'orders' AS tableName, COUNT(*)::BIGINT AS rowCount FROM order_headers
UNION ALL SELECT 'orderItems', COUNT(*) FROM order_items
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'sellers', COUNT(*) FROM sellers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'categoryTranslation', COUNT(*) FROM category_translation
UNION ALL SELECT 'orderReviews', COUNT(*) FROM order_reviews
UNION ALL SELECT 'orderPayments', COUNT(*) FROM order_payments
UNION ALL SELECT 'geolocation', COUNT(*) FROM geolocation
