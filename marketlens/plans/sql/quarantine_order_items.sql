-- Order lines whose order, product or seller is missing or unknown, with the first reason.
SELECT i.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id) THEN 'order'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) THEN 'product'
            ELSE 'seller' END AS reason
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
   OR NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
