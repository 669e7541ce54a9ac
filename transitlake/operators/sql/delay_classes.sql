-- Delay of each staged departure under the four classification schemes.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY consumed_at DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, departure_time DESC NULLS LAST,
             -- ties on the version columns: the greatest remaining values, column by column
             global_stop_id DESC NULLS LAST, stop_name DESC NULLS LAST, global_route_id DESC NULLS LAST, route_short_name DESC NULLS LAST,
             route_long_name DESC NULLS LAST, agency DESC NULLS LAST, city DESC NULLS LAST, scheduled_departure_time DESC NULLS LAST,
             is_real_time DESC NULLS LAST, trip_search_key DESC NULLS LAST, delay_seconds DESC NULLS LAST) AS rn
    FROM live_departures) WHERE rn = 1
)
SELECT id, delay_seconds,
  CASE WHEN scheduled_departure_time IS NULL OR departure_time IS NULL OR delay_seconds IS NULL
         THEN 'UNKNOWN'
       WHEN delay_seconds < -60 THEN 'EARLY'
       WHEN delay_seconds <= 300 THEN 'ON_TIME'
       WHEN delay_seconds <= 600 THEN 'LATE' ELSE 'VERY_LATE' END AS staging_class,
  CASE WHEN delay_seconds IS NULL THEN 'UNKNOWN'
       WHEN delay_seconds <= 0 THEN 'ON_TIME'
       WHEN delay_seconds <= 300 THEN 'LATE' ELSE 'VERY_LATE' END AS mart_class,
  CASE WHEN delay_seconds IS NULL THEN NULL
       ELSE delay_seconds BETWEEN -300 AND 300 END AS within_tolerance,
  CASE WHEN delay_seconds IS NULL THEN 'No Delay Data'
       WHEN delay_seconds <= 0 THEN 'On-Time/Early'
       WHEN delay_seconds <= 300 THEN 'Minor (0-5min)'
       WHEN delay_seconds <= 600 THEN 'Major (5-10min)' ELSE 'Severe (>10min)' END AS severity
FROM staged
