-- Order rows per kind of timeline or status anomaly.
WITH k AS (
    SELECT 'status_missing' AS anomaly, COUNT(*) FILTER (WHERE order_status IS NULL) AS n, COUNT(*) AS total FROM order_headers
    UNION ALL SELECT 'status_unknown', COUNT(*) FILTER (WHERE order_status NOT IN
        ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')), COUNT(*) FROM order_headers
    UNION ALL SELECT 'purchase_time_missing', COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL), COUNT(*) FROM order_headers
    UNION ALL SELECT 'delivered_without_time', COUNT(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL), COUNT(*) FROM order_headers
    UNION ALL SELECT 'delivered_before_purchase', COUNT(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp), COUNT(*) FROM order_headers
    UNION ALL SELECT 'estimate_missing', COUNT(*) FILTER (WHERE order_estimated_delivery_date IS NULL), COUNT(*) FROM order_headers
)
SELECT anomaly, n::BIGINT AS rows, ROUND(100.0::DOUBLE * n / NULLIF(total, 0), 2) AS share_pct FROM k
