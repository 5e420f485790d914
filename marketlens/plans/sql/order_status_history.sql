WITH settled AS (
  SELECT * FROM order_updates QUALIFY row_number() OVER (PARTITION BY order_id, status_timestamp ORDER BY update_id DESC) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_timestamp)
    - row_number() OVER (PARTITION BY order_id, order_status ORDER BY status_timestamp) AS island
  FROM settled
),
period AS (
  SELECT order_id, order_status, min(status_timestamp) AS valid_from FROM numbered GROUP BY order_id, order_status, island
)
SELECT *, (SELECT min(n.valid_from) FROM period n WHERE n.order_id = p.order_id AND n.valid_from > p.valid_from) AS valid_to
FROM period p
