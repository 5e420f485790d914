-- Share of NULL keys per table in the historical positional layout.
SELECT 'orders' AS tableName, COUNT(*)::BIGINT AS totalRows,
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE customer_id IS NULL) / NULLIF(COUNT(*), 0), 2) AS nullCustomerIdPercent,
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE order_id IS NULL) / NULLIF(COUNT(*), 0), 2) AS nullOrderIdPercent,
       0.0::DOUBLE AS nullProductIdPercent, 0.0::DOUBLE AS nullSellerIdPercent
FROM order_headers
UNION ALL
SELECT 'orderItems', COUNT(*),
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE order_id IS NULL) / NULLIF(COUNT(*), 0), 2),
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE product_id IS NULL) / NULLIF(COUNT(*), 0), 2),
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE seller_id IS NULL) / NULLIF(COUNT(*), 0), 2), 0.0
FROM order_items
UNION ALL
SELECT 'orderPayments', COUNT(*), ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE order_id IS NULL) / NULLIF(COUNT(*), 0), 2), 0.0, 0.0, 0.0
FROM order_payments
UNION ALL
SELECT 'orderReviews', COUNT(*), ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE order_id IS NULL) / NULLIF(COUNT(*), 0), 2), 0.0, 0.0, 0.0
FROM order_reviews
UNION ALL
SELECT 'customers', COUNT(*), ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE customer_id IS NULL) / NULLIF(COUNT(*), 0), 2), 0.0, 0.0, 0.0
FROM customers
UNION ALL
SELECT 'products', COUNT(*), ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE product_id IS NULL) / NULLIF(COUNT(*), 0), 2), 0.0, 0.0, 0.0
FROM products
UNION ALL
SELECT 'sellers', COUNT(*), ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE seller_id IS NULL) / NULLIF(COUNT(*), 0), 2), 0.0, 0.0, 0.0
FROM sellers
