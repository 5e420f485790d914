-- Current state per order from the deduplicated change feed.
WITH u AS (SELECT DISTINCT ON (update_id) * FROM order_updates),
r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY status_timestamp DESC, update_id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY order_id) AS n
    FROM u
)
SELECT order_id, order_status, status_timestamp, update_id, n::BIGINT AS updates FROM r WHERE rn = 1
