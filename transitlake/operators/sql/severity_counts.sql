-- Staged departures per dashboard severity class, zero-filled.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY consumed_at DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, departure_time DESC NULLS LAST,
             -- ties on the version columns: the greatest remaining values, column by column
             global_stop_id DESC NULLS LAST, stop_name DESC NULLS LAST, global_route_id DESC NULLS LAST, route_short_name DESC NULLS LAST,
             route_long_name DESC NULLS LAST, agency DESC NULLS LAST, city DESC NULLS LAST, scheduled_departure_time DESC NULLS LAST,
             is_real_time DESC NULLS LAST, trip_search_key DESC NULLS LAST, delay_seconds DESC NULLS LAST) AS rn
    FROM live_departures) WHERE rn = 1
), labelled AS (
  SELECT CASE WHEN delay_seconds IS NULL THEN 'No Delay Data'
              WHEN delay_seconds <= 0 THEN 'On-Time/Early'
              WHEN delay_seconds <= 300 THEN 'Minor (0-5min)'
              WHEN delay_seconds <= 600 THEN 'Major (5-10min)'
              ELSE 'Severe (>10min)' END AS severity
  FROM staged
), classes(severity) AS (
  VALUES ('No Delay Data'), ('On-Time/Early'), ('Minor (0-5min)'), ('Major (5-10min)'),
         ('Severe (>10min)')
)
SELECT c.severity, CAST(count(l.severity) AS BIGINT) AS departures
FROM classes c LEFT JOIN labelled l ON l.severity = c.severity
GROUP BY c.severity
