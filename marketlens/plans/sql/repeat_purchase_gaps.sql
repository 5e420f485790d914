-- Distribution of days between a person's consecutive orders.
WITH o AS (
    SELECT DISTINCT c.customer_unique_id AS person, h.order_id, h.order_purchase_timestamp AS ts
    FROM order_headers h JOIN customers c ON h.customer_id = c.customer_id
    WHERE h.order_purchase_timestamp IS NOT NULL
),
g AS (
    SELECT person, DATEDIFF('day', LAG(ts) OVER (PARTITION BY person ORDER BY ts, order_id)::DATE, ts::DATE) AS gap
    FROM o
)
SELECT gap::BIGINT AS gap_days, COUNT(*)::BIGINT AS pairs, COUNT(DISTINCT person)::BIGINT AS persons
FROM g WHERE gap IS NOT NULL GROUP BY 1
