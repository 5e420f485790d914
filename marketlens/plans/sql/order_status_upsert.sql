-- Order table with the latest status change of each order merged in.
WITH base AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM order_headers
),
u AS (SELECT DISTINCT ON (update_id) * FROM order_updates),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY status_timestamp DESC, update_id DESC) AS rn FROM u
),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT COALESCE(b.order_id, l.order_id) AS order_id, b.customer_id,
       CASE WHEN l.order_id IS NOT NULL THEN l.order_status ELSE b.order_status END AS order_status,
       b.order_purchase_timestamp,
       CASE WHEN l.order_status = 'delivered' THEN l.order_delivered_customer_date ELSE b.order_delivered_customer_date END AS order_delivered_customer_date,
       CASE WHEN l.order_estimated_delivery_date IS NOT NULL THEN l.order_estimated_delivery_date ELSE b.order_estimated_delivery_date END AS order_estimated_delivery_date,
       l.status_timestamp AS status_updated_at
FROM base b FULL OUTER JOIN latest l ON b.order_id = l.order_id
