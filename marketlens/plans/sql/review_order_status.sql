-- The last change of each review's order before the answer, and when that status began.
WITH changes AS (
    SELECT order_id, status_timestamp, arg_max(order_status, update_id) AS order_status
    FROM order_updates GROUP BY order_id, status_timestamp
),
steps AS (
    SELECT *, coalesce(order_status != lag(order_status) OVER w, true) AS begins
    FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY status_timestamp)
),
periods AS (SELECT order_id, order_status, status_timestamp AS since FROM steps WHERE begins)
SELECT r.review_id, r.order_id, r.review_score, r.review_answer_timestamp AS answered_at,
       (SELECT arg_max(p.order_status, p.since) FROM periods p WHERE p.order_id = r.order_id AND p.since <= r.review_answer_timestamp) AS order_status,
       (SELECT max(p.since) FROM periods p WHERE p.order_id = r.order_id AND p.since <= r.review_answer_timestamp) AS status_since
FROM order_reviews r
