-- Payments per purchase month and payment type.
SELECT DATE_TRUNC('month', o.order_purchase_timestamp)::DATE AS purchase_month, p.payment_type,
       COUNT(*)::BIGINT AS payments, COUNT(DISTINCT p.order_id)::BIGINT AS orders,
       SUM(p.payment_value)::DOUBLE AS total_value, AVG(p.payment_installments) AS avg_installments
FROM order_payments p JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers) o
  ON p.order_id = o.order_id
GROUP BY 1, 2
