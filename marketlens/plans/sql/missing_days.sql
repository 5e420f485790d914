-- Calendar dates between the first and last purchase with no order.
WITH days AS (SELECT DISTINCT order_purchase_timestamp::DATE AS d FROM order_headers WHERE order_purchase_timestamp IS NOT NULL),
cal AS (
    SELECT gs::DATE AS d FROM generate_series(
        (SELECT MIN(d) FROM days)::TIMESTAMP, (SELECT MAX(d) FROM days)::TIMESTAMP, INTERVAL 1 DAY) t(gs)
)
SELECT d AS missing_date FROM cal WHERE d NOT IN (SELECT d FROM days)
