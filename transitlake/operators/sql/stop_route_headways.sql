-- Gaps between consecutive actual departures per stop and route, within 60..7200 s.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY consumed_at DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, departure_time DESC NULLS LAST,
             -- ties on the version columns: the greatest remaining values, column by column
             global_stop_id DESC NULLS LAST, stop_name DESC NULLS LAST, global_route_id DESC NULLS LAST, route_short_name DESC NULLS LAST,
             route_long_name DESC NULLS LAST, agency DESC NULLS LAST, city DESC NULLS LAST, scheduled_departure_time DESC NULLS LAST,
             is_real_time DESC NULLS LAST, trip_search_key DESC NULLS LAST, delay_seconds DESC NULLS LAST) AS rn
    FROM live_departures) WHERE rn = 1
), gaps AS (
  SELECT id, global_stop_id AS stop_id, global_route_id AS route_id, scheduled_departure_time,
         departure_time - lag(departure_time) OVER (
           PARTITION BY global_stop_id, global_route_id ORDER BY departure_time, id) AS headway_seconds
  FROM staged
  WHERE global_route_id IS NOT NULL AND global_stop_id IS NOT NULL AND departure_time IS NOT NULL
)
SELECT id, stop_id, route_id,
       CAST(make_timestamp(scheduled_departure_time * 1000000) AS DATE) AS date,
       CAST(hour(make_timestamp(scheduled_departure_time * 1000000)) AS INTEGER) AS hour,
       CAST(headway_seconds AS BIGINT) AS headway_seconds
FROM gaps WHERE headway_seconds BETWEEN 60 AND 7200
