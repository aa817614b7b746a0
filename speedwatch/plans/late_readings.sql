-- Rows more than a day behind the newest event time of rows sent strictly earlier.
WITH e AS (
  SELECT event_id, camera_id, "timestamp" AT TIME ZONE 'UTC' AS ts, sent_at AT TIME ZONE 'UTC' AS sent_at FROM camera_event
),
s AS (SELECT sent_at, max(ts) AS mx FROM e GROUP BY sent_at),
p AS (SELECT sent_at, max(mx) OVER (ORDER BY sent_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM s),
b AS (
  SELECT e.event_id, e.camera_id, e.ts AS "timestamp", e.sent_at,
         (epoch_us(p.newest) - epoch_us(e.ts)) / 1000000.0 AS behind
  FROM e JOIN p ON e.sent_at = p.sent_at
)
SELECT * FROM b WHERE behind > 86400
