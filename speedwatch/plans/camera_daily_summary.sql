-- Per known camera and UTC day: reading count, distinct plates, speeding readings, speeds.
WITH r AS (
  SELECT event_id, car_plate, camera_id, "timestamp" AT TIME ZONE 'UTC' AS ts,
         CASE WHEN isnan(speed_reading) THEN NULL ELSE speed_reading END AS speed
  FROM camera_event
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, batch_id NULLS FIRST, car_plate NULLS FIRST,
    camera_id NULLS FIRST, "timestamp" NULLS FIRST, speed_reading NULLS FIRST, producer_id NULLS FIRST) = 1
)
SELECT r.camera_id, CAST(r.ts AS DATE) AS date, count(*) AS readings, count(DISTINCT r.car_plate) AS plates,
       count(*) FILTER (WHERE r.speed > c.speed_limit) AS speeding,
       avg(r.speed) AS mean_speed, max(r.speed) AS max_speed
FROM r JOIN camera c ON r.camera_id = c.camera_id
GROUP BY 1, 2
