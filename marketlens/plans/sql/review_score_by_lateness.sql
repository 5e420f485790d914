-- Mean review score by days early or late (clipped to +-15).
WITH o AS (
    SELECT DISTINCT order_id,
           GREATEST(LEAST(DATEDIFF('day', order_delivered_customer_date::DATE, order_estimated_delivery_date::DATE), 15), -15)::BIGINT AS d
    FROM order_headers
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT o.d AS days_early_late, COUNT(DISTINCT o.order_id)::BIGINT AS orders, COUNT(*)::BIGINT AS reviews,
       AVG(r.review_score) AS avg_review_score
FROM o JOIN order_reviews r ON o.order_id = r.order_id
GROUP BY 1
