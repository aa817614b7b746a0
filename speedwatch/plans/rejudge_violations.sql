-- What the speed limits in force change about the violations by each camera's own limit.
WITH a AS (SELECT * FROM {stream_changing_limits}),
b AS (
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS message_ts, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM rush_message
),
t AS (
  SELECT *, json_type(j, '$.event_id') AS k_event, json_type(j, '$.camera_id') AS k_cam,
         json_type(j, '$.timestamp') AS k_ts, json_type(j, '$.batch_id') AS k_batch, json_type(j, '$.car_plate') AS k_plate,
         json_type(j, '$.speed_reading') AS k_speed,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?') THEN try_cast(regexp_replace(json_extract_string(j, '$.timestamp'), '(Z|\+00:00)$', '') AS TIMESTAMP) END AS ts
  FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
dec AS (
SELECT topic, "partition", "offset", message_ts, json_extract_string(j, '$.event_id') AS event_id,
       CASE WHEN k_batch IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.batch_id') AS INTEGER) END AS batch_id,
       CASE WHEN k_plate = 'VARCHAR' THEN json_extract_string(j, '$.car_plate') END AS car_plate,
       CAST(json_extract(j, '$.camera_id') AS INTEGER) AS camera_id, ts AS "timestamp",
       CASE WHEN k_speed IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.speed_reading') AS DOUBLE) END AS speed_reading
FROM t
WHERE k_event = 'VARCHAR' AND k_cam IN ('UBIGINT', 'BIGINT') AND k_ts = 'VARCHAR' AND ts IS NOT NULL
),
firstmsg AS (
  SELECT * FROM dec
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_ts, topic, "partition", "offset") = 1
),
r AS (SELECT event_id, car_plate, camera_id, "timestamp" AS ts, speed_reading AS speed FROM firstmsg),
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
)
SELECT violation_id, car_plate, type, camera_id_start, camera_id_end, timestamp_start, timestamp_end, measured_speed, speed_limit, date FROM live
),
k AS (
  SELECT coalesce(a.violation_id, b.violation_id) AS violation_id, CASE WHEN a.violation_id IS NULL THEN 'withdrawn' WHEN b.violation_id IS NULL THEN 'added' ELSE 'kept' END AS outcome
  FROM a FULL JOIN b ON a.violation_id = b.violation_id
),
v AS (
  SELECT k.outcome, u.*, coalesce(camera_id_end, camera_id_start) AS camera_id, coalesce(timestamp_end, timestamp_start) AS ts
  FROM k JOIN (SELECT * FROM a UNION ALL SELECT * FROM b WHERE violation_id NOT IN (SELECT violation_id FROM a)) u ON k.violation_id = u.violation_id
),
limits AS (SELECT camera_id, valid_from AT TIME ZONE 'UTC' AS valid_from, speed_limit FROM limit_change QUALIFY row_number() OVER (PARTITION BY camera_id, valid_from ORDER BY change_id DESC) = 1)
SELECT v.car_plate, v.type, v.camera_id_start, v.camera_id_end, v.timestamp_start, v.timestamp_end, v.measured_speed, v.date, v.outcome,
       c.speed_limit AS limit_before, coalesce(m.speed_limit, c.speed_limit) AS limit_after
FROM v LEFT JOIN camera c ON v.camera_id = c.camera_id ASOF LEFT JOIN limits m ON v.camera_id = m.camera_id AND v.ts >= m.valid_from
