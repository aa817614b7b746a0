-- Each stored violation at its attributed known camera and time.
WITH m AS (
  SELECT "offset", published_at AT TIME ZONE 'UTC' AS published_at, json_transform(doc, '{"car_plate":"VARCHAR","date":{"$date":"VARCHAR"},"violations":[{"violation_id":"VARCHAR","type":"VARCHAR","camera_id_start":"INTEGER","camera_id_end":"INTEGER","timestamp_start":{"$date":"VARCHAR"},"timestamp_end":{"$date":"VARCHAR"},"measured_speed":"DOUBLE","speed_limit":"INTEGER"}]}') AS d
  FROM violation_feed
),
md AS (
  SELECT "offset", published_at, d.car_plate AS car_plate, CAST(CASE WHEN regexp_full_match(d.date."$date", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?') THEN try_cast(regexp_replace(d.date."$date", '(Z|\+00:00)$', '') AS TIMESTAMP) END AS DATE) AS date, d.violations AS vs
  FROM m
),
el AS (
  SELECT "offset", published_at, car_plate, date, generate_subscripts(vs, 1) - 1 AS position, unnest(vs) AS v
  FROM md
),
flatmsg AS (
  SELECT "offset", published_at, CAST(position AS INTEGER) AS position, car_plate, date,
         v.violation_id AS violation_id, v.type AS type, v.camera_id_start AS camera_id_start,
         v.camera_id_end AS camera_id_end, CASE WHEN regexp_full_match(v.timestamp_start."$date", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?') THEN try_cast(regexp_replace(v.timestamp_start."$date", '(Z|\+00:00)$', '') AS TIMESTAMP) END AS timestamp_start,
         CASE WHEN regexp_full_match(v.timestamp_end."$date", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?') THEN try_cast(regexp_replace(v.timestamp_end."$date", '(Z|\+00:00)$', '') AS TIMESTAMP) END AS timestamp_end, v.measured_speed AS measured_speed, v.speed_limit AS speed_limit
  FROM el
),
flat AS (
  SELECT DISTINCT car_plate, date, violation_id, type, camera_id_start, camera_id_end, timestamp_start, timestamp_end,
         measured_speed, speed_limit
  FROM flatmsg
),
att AS (
  SELECT f.*, CASE WHEN type = 'instantaneous' THEN camera_id_start ELSE camera_id_end END AS cam,
         CASE WHEN type = 'instantaneous' THEN timestamp_start ELSE timestamp_end END AS t
  FROM flat f
)
SELECT a.car_plate, a.date, a.violation_id, a.type, a.cam AS camera_id, a.t AS time, a.measured_speed, c.latitude, c.longitude
FROM att a JOIN camera c ON a.cam = c.camera_id
