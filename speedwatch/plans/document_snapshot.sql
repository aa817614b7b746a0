-- The store rebuilt from its change feed: distinct elements per plate and day.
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
docmeta AS (SELECT car_plate, date, max(published_at) AS last_published FROM md GROUP BY car_plate, date),
docarr AS (SELECT car_plate, date, list(struct_pack(violation_id := violation_id, type := type, camera_id_start := camera_id_start, camera_id_end := camera_id_end, timestamp_start := timestamp_start, timestamp_end := timestamp_end, measured_speed := measured_speed, speed_limit := speed_limit) ORDER BY timestamp_start NULLS FIRST, violation_id NULLS FIRST, type NULLS FIRST, camera_id_start NULLS FIRST, camera_id_end NULLS FIRST, timestamp_end NULLS FIRST, measured_speed NULLS FIRST, speed_limit NULLS FIRST) AS arr FROM flat GROUP BY car_plate, date),
snap AS (
  SELECT d.car_plate, d.date, coalesce(a.arr, []) AS violations, CAST(coalesce(len(a.arr), 0) AS INTEGER) AS violation_count,
         d.last_published
  FROM docmeta d LEFT JOIN docarr a ON a.car_plate IS NOT DISTINCT FROM d.car_plate AND a.date IS NOT DISTINCT FROM d.date
)
SELECT car_plate, date, violations, violation_count, last_published FROM snap
