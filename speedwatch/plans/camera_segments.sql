-- Each camera's successor by position (ties by id), with the length and the end limit.
WITH o AS (
  SELECT camera_id, position, speed_limit,
         lead(camera_id) OVER w AS nxt, lead(position) OVER w AS nxt_pos, lead(speed_limit) OVER w AS nxt_limit
  FROM camera WINDOW w AS (ORDER BY position, camera_id)
)
SELECT camera_id AS camera_id_start, nxt AS camera_id_end, nxt_pos - position AS distance_km, nxt_limit AS speed_limit
FROM o WHERE nxt IS NOT NULL
