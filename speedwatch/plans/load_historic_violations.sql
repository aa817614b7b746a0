-- Usable past violations parsed from text, equal rows once.
WITH ht AS (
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
)
SELECT violation_id, car_plate, type, camera_id_start, camera_id_end, timestamp_start, timestamp_end, measured_speed, speed_limit, date FROM hist
