-- One row of live headline figures over every staged departure.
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
SELECT CAST(count(*) AS BIGINT) AS departures,
       CAST(count(DISTINCT global_route_id) AS BIGINT) AS routes,
       CASE WHEN count(delay_seconds) = 0 THEN 100.0
            ELSE round(100.0 * count(*) FILTER (WHERE delay_seconds BETWEEN -300 AND 300)
                       / count(delay_seconds), 1) END AS on_time_pct,
       round(avg(delay_seconds) FILTER (WHERE delay_seconds BETWEEN 0 AND 1800) / 60.0, 1)
         AS avg_delay_minutes
FROM staged
