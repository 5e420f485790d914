WITH point AS (
  SELECT prefix, radians(median(lat)) AS lat, radians(median(lng)) AS lng
  FROM (SELECT DISTINCT lpad(geolocation_zip_code_prefix, 5, '0') AS prefix, geolocation_lat AS lat, geolocation_lng AS lng
        FROM geolocation)
  GROUP BY prefix
),
part AS (
  SELECT order_id, seller_id, sum(freight_value) AS freight FROM (SELECT DISTINCT * FROM order_items)
  WHERE order_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY ALL
),
shipped AS (
  SELECT part.*, o.order_purchase_timestamp::DATE AS bought, o.order_delivered_customer_date::DATE AS came,
    o.order_estimated_delivery_date::DATE AS promised,
    sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng) AS cosine,
    acos(CASE WHEN cosine > 1 THEN 1 ELSE cosine END) * 6371 AS km
  FROM part JOIN (SELECT DISTINCT * FROM order_headers WHERE order_status = 'delivered') o USING (order_id)
  LEFT JOIN sellers s ON s.seller_id = part.seller_id LEFT JOIN point a ON a.prefix = lpad(s.seller_zip_code_prefix, 5, '0')
  LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN point b ON b.prefix = lpad(c.customer_zip_code_prefix, 5, '0')
  WHERE came IS NOT NULL AND promised IS NOT NULL
)
SELECT (floor(km / 100) * 100)::BIGINT AS distance_km, count(*) AS deliveries, avg(freight::DOUBLE) AS avg_freight,
  avg(date_diff('day', bought, came)) AS avg_actual_days, 100 * count(*) FILTER (came > promised) / count(*) AS late_rate_pct
FROM shipped GROUP BY 1
