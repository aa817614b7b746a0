-- Violations dated after 2029-03-20 minus 1825 days.
WITH r AS (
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
ht AS (
  SELECT nullif(trim(violation_id), '') AS violation_id, nullif(trim(car_plate), '') AS car_plate,
         nullif(trim(camera_id_start), '') AS cs_t, nullif(trim(camera_id_end), '') AS ce_t,
         nullif(trim(timestamp_start), '') AS ts_t, nullif(trim(timestamp_end), '') AS te_t, nullif(trim(speed_reading), '') AS sp_t
  FROM violation_history
),
hp AS (
  SELECT *, try_cast(cs_t AS INTEGER) AS cs, try_cast(ce_t AS INTEGER) AS ce, CASE WHEN regexp_full_match(ts_t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?') THEN try_cast(regexp_replace(ts_t, '(Z|\+00:00)$', '') AS TIMESTAMP) END AS ts_s, CASE WHEN regexp_full_match(te_t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?') THEN try_cast(regexp_replace(te_t, '(Z|\+00:00)$', '') AS TIMESTAMP) END AS ts_e,
         CASE WHEN isnan(try_cast(sp_t AS DOUBLE)) THEN NULL ELSE try_cast(sp_t AS DOUBLE) END AS speed
  FROM ht
),
hist AS (
  SELECT DISTINCT violation_id, car_plate, 'average' AS type, cs AS camera_id_start, ce AS camera_id_end,
         ts_s AS timestamp_start, ts_e AS timestamp_end, speed AS measured_speed, NULL::INTEGER AS speed_limit,
         CAST(ts_s AS DATE) AS date
  FROM hp
  WHERE ts_s IS NOT NULL AND cs IS NOT NULL AND NOT (ce_t IS NOT NULL AND ce IS NULL) AND NOT (te_t IS NOT NULL AND ts_e IS NULL)
),
uni AS (
  SELECT 'historic' AS source, violation_id, car_plate, type, camera_id_start, camera_id_end, timestamp_start, timestamp_end, measured_speed, speed_limit, date FROM hist
  UNION ALL SELECT 'live' AS source, violation_id, car_plate, type, camera_id_start, camera_id_end, timestamp_start, timestamp_end, measured_speed, speed_limit, date FROM live
)
SELECT source, violation_id, car_plate, type, camera_id_start, camera_id_end, timestamp_start, timestamp_end, measured_speed, speed_limit, date FROM uni WHERE date > DATE '2029-03-20' - INTERVAL 1825 DAY
