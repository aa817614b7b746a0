-- Every reading triple at cameras 1, 2, 3 of one plate, each step within ten minutes.
WITH r AS (
  SELECT event_id, car_plate, camera_id, "timestamp" AT TIME ZONE 'UTC' AS ts,
         CASE WHEN isnan(speed_reading) THEN NULL ELSE speed_reading END AS speed
  FROM camera_event
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, batch_id NULLS FIRST, car_plate NULLS FIRST,
    camera_id NULLS FIRST, "timestamp" NULLS FIRST, speed_reading NULLS FIRST, producer_id NULLS FIRST) = 1
),
l AS (SELECT r.*, c.speed_limit, coalesce(r.speed > c.speed_limit, false) AS flag
      FROM r LEFT JOIN camera c ON r.camera_id = c.camera_id)
SELECT a.car_plate,
       a.event_id AS event_id_a, a.camera_id AS camera_id_a, a.ts AS timestamp_a, a.speed AS speed_reading_a, a.flag AS speed_flag_instant_a,
       b.event_id AS event_id_b, b.camera_id AS camera_id_b, b.ts AS timestamp_b, b.speed AS speed_reading_b, b.flag AS speed_flag_instant_b,
       c.event_id AS event_id_c, c.camera_id AS camera_id_c, c.ts AS timestamp_c, c.speed AS speed_reading_c, c.flag AS speed_flag_instant_c,
       (a.speed + b.speed) / 2 AS avg_speed_reading_ab,
       coalesce((a.speed + b.speed) / 2 > b.speed_limit, false) AS speed_flag_average_ab,
       (b.speed + c.speed) / 2 AS avg_speed_reading_bc,
       coalesce((b.speed + c.speed) / 2 > c.speed_limit, false) AS speed_flag_average_bc
FROM l a
JOIN l b ON a.car_plate = b.car_plate AND a.camera_id = 1 AND b.camera_id = 2
        AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 10 MINUTE
JOIN l c ON b.car_plate = c.car_plate AND c.camera_id = 3
        AND c.ts > b.ts AND c.ts <= b.ts + INTERVAL 10 MINUTE
