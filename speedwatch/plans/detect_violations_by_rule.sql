-- Every speeding reading at a known camera and every speeding adjacent-camera segment.
WITH r AS (
  SELECT event_id, car_plate, camera_id, "timestamp" AT TIME ZONE 'UTC' AS ts,
         CASE WHEN isnan(speed_reading) THEN NULL ELSE speed_reading END AS speed
  FROM camera_event
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, batch_id NULLS FIRST, car_plate NULLS FIRST,
    camera_id NULLS FIRST, "timestamp" NULLS FIRST, speed_reading NULLS FIRST, producer_id NULLS FIRST) = 1
),
seg AS (
  SELECT camera_id AS cs, lead(camera_id) OVER w AS ce, lead(speed_limit) OVER w AS lim
  FROM camera WINDOW w AS (ORDER BY position, camera_id)
),
v AS (
  SELECT DISTINCT * FROM (
    SELECT r.car_plate, 'instantaneous' AS type, r.camera_id AS cs, NULL::INT AS ce, r.ts AS ts_s,
           NULL::TIMESTAMP AS ts_e, r.speed, c.speed_limit AS lim
    FROM r JOIN camera c ON r.camera_id = c.camera_id WHERE r.speed > c.speed_limit
    UNION ALL
    SELECT x.car_plate, 'average', x.camera_id, y.camera_id, x.ts, y.ts, (x.speed + y.speed) / 2, seg.lim
    FROM r x JOIN seg ON x.camera_id = seg.cs
    JOIN r y ON y.car_plate = x.car_plate AND y.camera_id = seg.ce
            AND y.ts > x.ts AND y.ts <= x.ts + INTERVAL 10 MINUTE
    WHERE (x.speed + y.speed) / 2 > seg.lim
  )
)
SELECT {violation_id} AS violation_id,
       car_plate, type, cs AS camera_id_start, ce AS camera_id_end, ts_s AS timestamp_start, ts_e AS timestamp_end,
       speed AS measured_speed, lim AS speed_limit,
       CAST(CASE WHEN type = 'average' THEN ts_e ELSE ts_s END AS DATE) AS date
FROM v
