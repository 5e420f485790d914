-- Orders whose payments do not add up to the value of their lines.
WITH ids AS (SELECT DISTINCT order_id FROM order_headers),
it AS (SELECT order_id, SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS t FROM order_items GROUP BY 1),
pt AS (SELECT order_id, SUM(payment_value) AS t FROM order_payments GROUP BY 1),
j AS (
    SELECT ids.order_id, COALESCE(it.t, 0)::DECIMAL(18, 2) AS items_total, COALESCE(pt.t, 0)::DECIMAL(18, 2) AS paid_total
    FROM ids LEFT JOIN it ON ids.order_id = it.order_id LEFT JOIN pt ON ids.order_id = pt.order_id
)
SELECT order_id, items_total, paid_total, (paid_total - items_total)::DECIMAL(18, 2) AS difference
FROM j WHERE paid_total <> items_total
