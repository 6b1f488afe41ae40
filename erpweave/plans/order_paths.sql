-- Ways from creation to finish: milestones of an order by time, equal times in the named order.
-- uses: order_event_log
WITH steps AS (
  SELECT *, list_position(['created', 'released', 'started', 'finished'], event) AS rank FROM order_event_log
  WHERE event IN ('created', 'released', 'started', 'finished')
), walked AS (
  SELECT string_agg(event, ' > ' ORDER BY event_time, rank) AS path,
    date_diff('day', min(event_time), max(event_time)) AS days
  FROM steps GROUP BY client, order_number
)
SELECT path, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share, median(days) AS median_days
FROM walked GROUP BY path
