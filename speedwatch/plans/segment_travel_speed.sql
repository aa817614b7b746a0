-- Distance over travel time for every adjacent-camera pair of one plate within ten minutes.
WITH r AS (
  SELECT event_id, car_plate, camera_id, "timestamp" AT TIME ZONE 'UTC' AS ts
  FROM camera_event
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, batch_id NULLS FIRST, car_plate NULLS FIRST,
    camera_id NULLS FIRST, "timestamp" NULLS FIRST, speed_reading NULLS FIRST, producer_id NULLS FIRST) = 1
),
seg AS (
  SELECT camera_id AS cs, position AS ps, lead(camera_id) OVER w AS ce, lead(position) OVER w AS pe,
         lead(speed_limit) OVER w AS lim
  FROM camera WINDOW w AS (ORDER BY position, camera_id)
),
p AS (
  SELECT x.event_id AS event_id_start, y.event_id AS event_id_end, x.car_plate,
         x.camera_id AS camera_id_start, y.camera_id AS camera_id_end, x.ts AS timestamp_start, y.ts AS timestamp_end,
         abs(seg.pe - seg.ps) * 3600000000.0 / (epoch_us(y.ts) - epoch_us(x.ts)) AS travel_speed,
         seg.lim AS speed_limit
  FROM r x JOIN seg ON x.camera_id = seg.cs
  JOIN r y ON y.car_plate = x.car_plate AND y.camera_id = seg.ce
          AND y.ts > x.ts AND y.ts <= x.ts + INTERVAL 10 MINUTE
)
SELECT *, coalesce(travel_speed > speed_limit, false) AS over_limit FROM p
