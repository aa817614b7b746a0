-- The camera dimension renamed for storage.
SELECT camera_id, latitude AS lat, longitude AS long, position AS pos, speed_limit FROM camera
