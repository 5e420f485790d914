-- Each order waits for the person's next one, or until the newest purchase.
WITH bought AS (
    SELECT DISTINCT c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS ts
    FROM order_headers o JOIN customers c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL
),
waits AS (
    SELECT lead(ts) OVER (PARTITION BY person ORDER BY ts, order_id) IS NOT NULL AS came_back,
           date_diff('day', CAST(ts AS DATE), CAST(coalesce(lead(ts) OVER (PARTITION BY person ORDER BY ts, order_id), (SELECT max(ts) FROM bought)) AS DATE)) AS days
    FROM bought
),
ended AS (SELECT days, count(*) AS returned FROM waits WHERE came_back GROUP BY days),
risk AS (SELECT e.days, e.returned, (SELECT count(*) FROM waits w WHERE w.days >= e.days) AS at_risk FROM ended e)
SELECT r.days, r.at_risk, r.returned, 1 - (SELECT product(1 - x.returned / x.at_risk) FROM risk x WHERE x.days <= r.days) AS returned_share
FROM risk r
