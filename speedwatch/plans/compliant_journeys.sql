-- Complete journeys at cameras 1, 2, 3 whose five flags are all false.
WITH r AS (
  SELECT event_id, car_plate, camera_id, "timestamp" AT TIME ZONE 'UTC' AS ts,
         CASE WHEN isnan(speed_reading) THEN NULL ELSE speed_reading END AS speed
  FROM camera_event
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, batch_id NULLS FIRST, car_plate NULLS FIRST,
    camera_id NULLS FIRST, "timestamp" NULLS FIRST, speed_reading NULLS FIRST, producer_id NULLS FIRST) = 1
),
l AS (SELECT r.*, c.speed_limit FROM r LEFT JOIN camera c ON r.camera_id = c.camera_id)
SELECT a.event_id AS event_id_a, b.event_id AS event_id_b, c.event_id AS event_id_c, a.car_plate,
       a.ts AS timestamp_a, c.ts AS timestamp_c
FROM l a
JOIN l b ON a.car_plate = b.car_plate AND a.camera_id = 1 AND b.camera_id = 2
        AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 10 MINUTE
JOIN l c ON b.car_plate = c.car_plate AND c.camera_id = 3
        AND c.ts > b.ts AND c.ts <= b.ts + INTERVAL 10 MINUTE
WHERE NOT coalesce(a.speed > a.speed_limit, false)
  AND NOT coalesce(b.speed > b.speed_limit, false)
  AND NOT coalesce(c.speed > c.speed_limit, false)
  AND NOT coalesce((a.speed + b.speed) / 2 > b.speed_limit, false)
  AND NOT coalesce((b.speed + c.speed) / 2 > c.speed_limit, false)
