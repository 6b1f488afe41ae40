-- Rows per plant in each late-delivery bucket.
-- uses: process_order
SELECT plant,
  count(*) FILTER (WHERE late_delivery_bucket = 'On-Time') AS on_time,
  count(*) FILTER (WHERE late_delivery_bucket = 'Slightly Late') AS slightly_late,
  count(*) FILTER (WHERE late_delivery_bucket = 'Moderately Late') AS moderately_late,
  count(*) FILTER (WHERE late_delivery_bucket = 'Severely Late') AS severely_late
FROM process_order GROUP BY plant
