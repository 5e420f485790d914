-- Lines of billable orders grouped by every choice of month, state and category.
WITH sold AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month, s.seller_state,
           c.product_category_name_english AS category, i.order_id, i.price + i.freight_value AS amount
    FROM order_items i JOIN order_headers o USING (order_id)
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p ON p.product_id = i.product_id
    LEFT JOIN category_translation c ON c.product_category_name = p.product_category_name
    WHERE o.order_status NOT IN ('canceled', 'unavailable')
)
SELECT purchase_month, seller_state, category, grouping(purchase_month) = 1 AS all_months, grouping(seller_state) = 1 AS all_states,
       grouping(category) = 1 AS all_categories, count(DISTINCT order_id) AS orders, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM sold GROUP BY CUBE (purchase_month, seller_state, category)
