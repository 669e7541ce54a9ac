-- The ten live routes with the highest mean positive delay.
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
SELECT global_route_id AS route_id, route_short_name, CAST(count(*) AS BIGINT) AS records,
       round(avg(delay_seconds), 1) AS avg_delay_seconds
FROM staged WHERE delay_seconds > 0
GROUP BY ALL
ORDER BY avg_delay_seconds DESC NULLS LAST, route_id ASC NULLS FIRST,
         route_short_name ASC NULLS FIRST
LIMIT 10
