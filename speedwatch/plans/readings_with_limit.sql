-- Each reading with its camera's limit and the strict spot-speed test.
WITH r AS (
  SELECT event_id, car_plate, camera_id, "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
         CASE WHEN isnan(speed_reading) THEN NULL ELSE speed_reading END AS speed_reading
  FROM camera_event
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, batch_id NULLS FIRST, car_plate NULLS FIRST,
    camera_id NULLS FIRST, "timestamp" NULLS FIRST, speed_reading NULLS FIRST, producer_id NULLS FIRST) = 1
)
SELECT r.event_id, r.car_plate, r.camera_id, r."timestamp", r.speed_reading, c.speed_limit,
       coalesce(r.speed_reading > c.speed_limit, false) AS speed_flag_instant
FROM r LEFT JOIN camera c ON r.camera_id = c.camera_id
