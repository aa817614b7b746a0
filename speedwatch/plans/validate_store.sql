-- Stored violations that break a rule of the data model, once per rule.
WITH v AS (SELECT * FROM {flatten_documents}),
broken AS (
  SELECT 'type' AS rule, v.* FROM v WHERE type IS NULL OR type NOT IN ('instantaneous', 'average')
  UNION ALL SELECT 'end', v.* FROM v WHERE (type = 'instantaneous' AND (camera_id_end IS NOT NULL OR timestamp_end IS NOT NULL))
    OR (type = 'average' AND (camera_id_end IS NULL OR timestamp_end IS NULL))
  UNION ALL SELECT 'start', v.* FROM v WHERE timestamp_start IS NULL
  UNION ALL SELECT 'id', v.* FROM v WHERE violation_id IS NULL OR violation_id IN (SELECT violation_id FROM v WHERE violation_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'camera', v.* FROM v WHERE camera_id_start IS NULL OR camera_id_start NOT IN (SELECT camera_id FROM camera)
    OR (camera_id_end IS NOT NULL AND camera_id_end NOT IN (SELECT camera_id FROM camera))
  UNION ALL SELECT 'vehicle', v.* FROM v WHERE car_plate IS NULL OR car_plate NOT IN (SELECT car_plate FROM {load_vehicles} WHERE car_plate IS NOT NULL)
  UNION ALL SELECT 'speed', v.* FROM v WHERE measured_speed IS NULL OR measured_speed <= speed_limit
)
SELECT rule, car_plate, date, violation_id, type, camera_id_start, camera_id_end, timestamp_start, timestamp_end, measured_speed, speed_limit FROM broken
