-- Readable stream messages as typed readings.
WITH m AS (
  SELECT topic, "partition", "offset", CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM event_message
),
t AS (
  SELECT *, json_type(j, '$.event_id') AS k_event, json_type(j, '$.camera_id') AS k_cam,
         json_type(j, '$.timestamp') AS k_ts, json_type(j, '$.batch_id') AS k_batch, json_type(j, '$.car_plate') AS k_plate,
         json_type(j, '$.speed_reading') AS k_speed,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?') THEN try_cast(regexp_replace(json_extract_string(j, '$.timestamp'), '(Z|\+00:00)$', '') AS TIMESTAMP) END AS ts
  FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
SELECT topic, "partition", "offset", json_extract_string(j, '$.event_id') AS event_id,
       CASE WHEN k_batch IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.batch_id') AS INTEGER) END AS batch_id,
       CASE WHEN k_plate = 'VARCHAR' THEN json_extract_string(j, '$.car_plate') END AS car_plate,
       CAST(json_extract(j, '$.camera_id') AS INTEGER) AS camera_id, ts AS "timestamp",
       CASE WHEN k_speed IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.speed_reading') AS DOUBLE) END AS speed_reading
FROM t
WHERE k_event = 'VARCHAR' AND k_cam IN ('UBIGINT', 'BIGINT') AND k_ts = 'VARCHAR' AND ts IS NOT NULL
