-- Counts of one vehicle load.
WITH vp AS (
  SELECT *, CASE WHEN regexp_full_match(registration_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?') THEN try_cast(regexp_replace(registration_date, '(Z|\+00:00)$', '') AS TIMESTAMP) END AS reg FROM vehicle
),
valid AS (SELECT * FROM vp WHERE reg IS NOT NULL),
ch AS (
  SELECT record_no, car_plate, reg AS registration_date,
         CASE WHEN row_number() OVER w = 1 THEN 'insert'
              WHEN reg > max(reg) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'update'
              ELSE 'ignored' END AS change
  FROM valid WINDOW w AS (PARTITION BY car_plate ORDER BY record_no)
)
SELECT (SELECT count(*) FROM vehicle) AS rows_read, (SELECT count(*) FROM vp WHERE reg IS NULL) AS rows_invalid,
       count(*) FILTER (WHERE change = 'insert') AS plates_added,
       count(*) FILTER (WHERE change = 'update') AS updates_applied,
       count(*) FILTER (WHERE change = 'ignored') AS rows_ignored
FROM ch
