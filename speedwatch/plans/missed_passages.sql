-- Pairs of a plate's readings around a camera, and those without a reading at the camera between them.
WITH r AS (SELECT car_plate, event_id, camera_id, "timestamp" AS ts FROM {camera_readings} WHERE car_plate IS NOT NULL),
s AS (SELECT camera_id, lag(camera_id) OVER w AS prev, lead(camera_id) OVER w AS next FROM camera WINDOW w AS (ORDER BY position, camera_id)),
p AS (
  SELECT s.camera_id, y.ts AS ty,
         NOT EXISTS (SELECT 1 FROM r m WHERE m.car_plate = x.car_plate AND m.camera_id = s.camera_id AND m.ts >= x.ts AND m.ts <= y.ts) AS missed
  FROM s JOIN r x ON x.camera_id = s.prev
  JOIN r y ON y.camera_id = s.next AND y.car_plate = x.car_plate AND y.ts > x.ts AND y.ts <= x.ts + INTERVAL 20 MINUTE
)
SELECT camera_id, CAST(ty AS DATE) AS date, count(*) AS passages, count(*) FILTER (missed) AS missed,
       count(*) FILTER (missed) / count(*) AS missed_share
FROM p GROUP BY ALL
