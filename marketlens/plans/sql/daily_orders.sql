-- Order rows per purchase date.
SELECT order_purchase_timestamp::DATE AS order_date, COUNT(*)::BIGINT AS orders
FROM order_headers WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
