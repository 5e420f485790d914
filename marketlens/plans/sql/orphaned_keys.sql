-- Child rows whose foreign key is NULL or has no parent.
SELECT 'orphanedCustomerId' AS foreignKeys, COUNT(*)::BIGINT AS orphan_count
FROM order_headers o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'orphanedOrderId', COUNT(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'orphanedProductId', COUNT(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'orphanedSellerId', COUNT(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
