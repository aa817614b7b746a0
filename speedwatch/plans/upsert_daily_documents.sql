-- Detected violations merged into the stored documents; stored elements first.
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
),
r AS (
  SELECT event_id, car_plate, camera_id, "timestamp" AT TIME ZONE 'UTC' AS ts,
         CASE WHEN isnan(speed_reading) THEN NULL ELSE speed_reading END AS speed
  FROM camera_event
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, batch_id NULLS FIRST, car_plate NULLS FIRST,
    camera_id NULLS FIRST, "timestamp" NULLS FIRST, speed_reading NULLS FIRST, producer_id NULLS FIRST) = 1
),
l AS (SELECT r.*, c.speed_limit FROM r LEFT JOIN camera c ON r.camera_id = c.camera_id),
j AS (
  SELECT a.car_plate, a.camera_id AS ca, b.camera_id AS cb, c.camera_id AS cc, a.ts AS ta, b.ts AS tb, c.ts AS tc,
         a.speed AS sa, b.speed AS sb, c.speed AS sc, a.speed_limit AS la, b.speed_limit AS lb, c.speed_limit AS lc
  FROM l a
  JOIN l b ON a.car_plate = b.car_plate AND a.camera_id = 1 AND b.camera_id = 2
          AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 10 MINUTE
  JOIN l c ON b.car_plate = c.car_plate AND c.camera_id = 3
          AND c.ts > b.ts AND c.ts <= b.ts + INTERVAL 10 MINUTE
),
v AS (
  SELECT DISTINCT * FROM (
    SELECT car_plate, 'instantaneous' AS type, ca AS cs, NULL::INT AS ce, ta AS ts_s, NULL::TIMESTAMP AS ts_e, sa AS speed, la AS lim FROM j WHERE sa > la
    UNION ALL SELECT car_plate, 'instantaneous', cb, NULL, tb, NULL, sb, lb FROM j WHERE sb > lb
    UNION ALL SELECT car_plate, 'instantaneous', cc, NULL, tc, NULL, sc, lc FROM j WHERE sc > lc
    UNION ALL SELECT car_plate, 'average', ca, cb, ta, tb, (sa + sb) / 2, lb FROM j WHERE (sa + sb) / 2 > lb
    UNION ALL SELECT car_plate, 'average', cb, cc, tb, tc, (sb + sc) / 2, lc FROM j WHERE (sb + sc) / 2 > lc
  )
),
live AS (
  SELECT {violation_id} AS violation_id,
         car_plate, type, cs AS camera_id_start, ce AS camera_id_end, ts_s AS timestamp_start, ts_e AS timestamp_end,
         speed AS measured_speed, lim AS speed_limit,
         CAST(CASE WHEN type = 'average' THEN ts_e ELSE ts_s END AS DATE) AS date
  FROM v
),
fresh AS (
  SELECT * FROM live
  QUALIFY row_number() OVER (PARTITION BY car_plate, date, type, camera_id_start, camera_id_end, timestamp_start,
                                          timestamp_end, measured_speed ORDER BY violation_id) = 1
),
sflat AS (SELECT car_plate, date, unnest(violations, recursive := true) FROM snap),
added AS (
  SELECT f.* FROM fresh f
  WHERE NOT EXISTS (
    SELECT 1 FROM sflat s WHERE s.car_plate IS NOT DISTINCT FROM f.car_plate AND s.date IS NOT DISTINCT FROM f.date
      AND s.type IS NOT DISTINCT FROM f.type AND s.camera_id_start IS NOT DISTINCT FROM f.camera_id_start
      AND s.camera_id_end IS NOT DISTINCT FROM f.camera_id_end AND s.timestamp_start IS NOT DISTINCT FROM f.timestamp_start
      AND s.timestamp_end IS NOT DISTINCT FROM f.timestamp_end AND s.measured_speed IS NOT DISTINCT FROM f.measured_speed)
),
addarr AS (SELECT car_plate, date, list(struct_pack(violation_id := violation_id, type := type, camera_id_start := camera_id_start, camera_id_end := camera_id_end, timestamp_start := timestamp_start, timestamp_end := timestamp_end, measured_speed := measured_speed, speed_limit := speed_limit) ORDER BY timestamp_start NULLS FIRST, violation_id NULLS FIRST, type NULLS FIRST, camera_id_start NULLS FIRST, camera_id_end NULLS FIRST, timestamp_end NULLS FIRST, measured_speed NULLS FIRST, speed_limit NULLS FIRST) AS arr FROM added GROUP BY car_plate, date),
merged AS (
  SELECT coalesce(s.car_plate, a.car_plate) AS car_plate, coalesce(s.date, a.date) AS date,
         list_concat(coalesce(s.violations, []), coalesce(a.arr, [])) AS violations, coalesce(len(a.arr), 0) AS added
  FROM snap s FULL OUTER JOIN addarr a ON s.car_plate IS NOT DISTINCT FROM a.car_plate AND s.date IS NOT DISTINCT FROM a.date
)
SELECT car_plate, date, violations, CAST(len(violations) AS INTEGER) AS violation_count, CAST(added AS INTEGER) AS added
FROM merged
