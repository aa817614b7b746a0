-- One reading per event_id: the copy with the earliest sent_at; NaN speeds become null.
SELECT event_id, batch_id, car_plate, camera_id,
       "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       CASE WHEN isnan(speed_reading) THEN NULL ELSE speed_reading END AS speed_reading,
       producer_id,
       sent_at AT TIME ZONE 'UTC' AS sent_at
FROM camera_event
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, batch_id NULLS FIRST, car_plate NULLS FIRST,
    camera_id NULLS FIRST, "timestamp" NULLS FIRST, speed_reading NULLS FIRST, producer_id NULLS FIRST) = 1
