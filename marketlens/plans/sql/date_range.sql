-- Purchase-time span of the orders.
SELECT MIN(order_purchase_timestamp) AS firstOrderDate, MAX(order_purchase_timestamp) AS lastOrderDate,
       COUNT(DISTINCT order_purchase_timestamp::DATE)::BIGINT AS PurchaseDays,
       (MAX(order_purchase_timestamp)::DATE - MIN(order_purchase_timestamp)::DATE)::BIGINT AS calendarDays
FROM order_headers
