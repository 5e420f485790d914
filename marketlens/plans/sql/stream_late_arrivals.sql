-- Arrival delays of status changes per arrival day.
WITH u AS (SELECT DISTINCT ON (update_id) *, (EPOCH(ingested_at) - EPOCH(status_timestamp))::BIGINT AS delay FROM order_updates)
SELECT ingested_at::DATE AS arrival_date, COUNT(*)::BIGINT AS updates,
       COUNT(*) FILTER (WHERE delay > 3600)::BIGINT AS late_updates, MAX(delay)::BIGINT AS max_delay_seconds
FROM u GROUP BY 1
