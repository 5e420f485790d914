-- Revenue per seller over orders with at least one 'delivered' update.
WITH d AS (SELECT DISTINCT order_id FROM order_updates WHERE order_status = 'delivered')
SELECT i.seller_id, COUNT(DISTINCT i.order_id)::BIGINT AS delivered_orders,
       SUM(i.price + i.freight_value)::DOUBLE AS revenue
FROM order_items i JOIN d ON i.order_id = d.order_id
GROUP BY 1
