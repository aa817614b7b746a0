-- Replay groups with their row counts.
SELECT batch_id, count(*) AS rows FROM camera_event GROUP BY batch_id ORDER BY batch_id
