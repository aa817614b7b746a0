-- Successive readings of a plate that need more than 250 km/h between their cameras.
WITH r AS (
  SELECT e.car_plate, e.event_id, e.camera_id, e."timestamp", c.position
  FROM {camera_readings} e JOIN camera c ON e.camera_id = c.camera_id WHERE e.car_plate IS NOT NULL
),
n AS (
  SELECT *, lead(event_id) OVER w AS event_id_next, lead(camera_id) OVER w AS camera_id_next,
         lead("timestamp") OVER w AS timestamp_next, lead(position) OVER w AS position_next
  FROM r WINDOW w AS (PARTITION BY car_plate ORDER BY "timestamp", event_id)
),
d AS (
  SELECT *, abs(position_next - position) AS distance_km, CAST(epoch_us(timestamp_next) - epoch_us("timestamp") AS DOUBLE) AS us
  FROM n WHERE event_id_next IS NOT NULL
)
SELECT car_plate, event_id AS event_id_first, event_id_next, camera_id AS camera_id_first, camera_id_next,
       "timestamp" AS timestamp_first, timestamp_next, distance_km, CASE WHEN us > 0 THEN distance_km / (us / 3600000000) END AS needed_speed
FROM d WHERE distance_km > 0 AND (us = 0 OR distance_km / (us / 3600000000) > 250)
