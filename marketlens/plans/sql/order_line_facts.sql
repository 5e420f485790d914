SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
  o.order_status, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state, s.seller_state,
  t.product_category_name_english AS category,
  date_diff('day', o.order_delivered_customer_date::DATE, o.order_estimated_delivery_date::DATE) AS days_early_late,
  (SELECT avg(r.review_score) FROM order_reviews r WHERE r.order_id = i.order_id) AS review_score
FROM order_items i
LEFT JOIN (SELECT DISTINCT * FROM order_headers) o ON o.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
