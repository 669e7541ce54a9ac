-- Live routes with more than five known delays, most delayed departures first.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY consumed_at DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, departure_time DESC NULLS LAST,
             -- ties on the version columns: the greatest remaining values, column by column
             global_stop_id DESC NULLS LAST, stop_name DESC NULLS LAST, global_route_id DESC NULLS LAST, route_short_name DESC NULLS LAST,
             route_long_name DESC NULLS LAST, agency DESC NULLS LAST, city DESC NULLS LAST, scheduled_departure_time DESC NULLS LAST,
             is_real_time DESC NULLS LAST, trip_search_key DESC NULLS LAST, delay_seconds DESC NULLS LAST) AS rn
    FROM live_departures) WHERE rn = 1
), g AS (
  SELECT global_route_id AS route_id, route_short_name, CAST(count(*) AS BIGINT) AS known,
         CAST(count(*) FILTER (WHERE delay_seconds > 0) AS BIGINT) AS delayed,
         CAST(count(*) FILTER (WHERE delay_seconds <= 0) AS BIGINT) AS on_time,
         avg(delay_seconds) FILTER (WHERE delay_seconds > 0) AS pos,
         max(delay_seconds) AS mx
  FROM staged WHERE delay_seconds IS NOT NULL
  GROUP BY ALL
  HAVING count(*) > 5
)
SELECT route_id, route_short_name, known, delayed, on_time,
       round(100.0 * delayed / known, 1) AS delayed_pct,
       round(100.0 * on_time / known, 1) AS on_time_pct,
       round(pos / 60.0, 1) AS avg_delay_minutes,
       round(mx / 60.0, 1) AS max_delay_minutes
FROM g
ORDER BY delayed DESC NULLS LAST, avg_delay_minutes DESC NULLS LAST, route_id ASC NULLS FIRST,
         route_short_name ASC NULLS FIRST
LIMIT 15
