-- Each journey's true flags unpivoted into typed violations, one row per journey and flag.
WITH r AS (
  SELECT event_id, car_plate, camera_id, "timestamp" AT TIME ZONE 'UTC' AS ts,
         CASE WHEN isnan(speed_reading) THEN NULL ELSE speed_reading END AS speed
  FROM camera_event
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, batch_id NULLS FIRST, car_plate NULLS FIRST,
    camera_id NULLS FIRST, "timestamp" NULLS FIRST, speed_reading NULLS FIRST, producer_id NULLS FIRST) = 1
),
l AS (SELECT r.*, c.speed_limit FROM r LEFT JOIN camera c ON r.camera_id = c.camera_id),
j AS (
  SELECT a.car_plate, a.event_id AS ea, b.event_id AS eb, c.event_id AS ec,
         a.camera_id AS ca, b.camera_id AS cb, c.camera_id AS cc, a.ts AS ta, b.ts AS tb, c.ts AS tc,
         a.speed AS sa, b.speed AS sb, c.speed AS sc, a.speed_limit AS la, b.speed_limit AS lb, c.speed_limit AS lc
  FROM l a
  JOIN l b ON a.car_plate = b.car_plate AND a.camera_id = 1 AND b.camera_id = 2
          AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 10 MINUTE
  JOIN l c ON b.car_plate = c.car_plate AND c.camera_id = 3
          AND c.ts > b.ts AND c.ts <= b.ts + INTERVAL 10 MINUTE
),
v AS (
  SELECT ea, eb, ec, car_plate, 'instantaneous' AS type, ca AS cs, NULL::INT AS ce, ta AS ts_s, NULL::TIMESTAMP AS ts_e, sa AS speed, la AS lim FROM j WHERE sa > la
  UNION ALL SELECT ea, eb, ec, car_plate, 'instantaneous', cb, NULL, tb, NULL, sb, lb FROM j WHERE sb > lb
  UNION ALL SELECT ea, eb, ec, car_plate, 'instantaneous', cc, NULL, tc, NULL, sc, lc FROM j WHERE sc > lc
  UNION ALL SELECT ea, eb, ec, car_plate, 'average', ca, cb, ta, tb, (sa + sb) / 2, lb FROM j WHERE (sa + sb) / 2 > lb
  UNION ALL SELECT ea, eb, ec, car_plate, 'average', cb, cc, tb, tc, (sb + sc) / 2, lc FROM j WHERE (sb + sc) / 2 > lc
)
SELECT ea AS event_id_a, eb AS event_id_b, ec AS event_id_c, car_plate, type,
       cs AS camera_id_start, ce AS camera_id_end, ts_s AS timestamp_start, ts_e AS timestamp_end,
       speed AS measured_speed, lim AS speed_limit,
       CAST(CASE WHEN type = 'average' THEN ts_e ELSE ts_s END AS DATE) AS date
FROM v
