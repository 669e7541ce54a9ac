-- Per clock hour of the live feed: departures, real-time, delayed, whole-percent delayed.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY consumed_at DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, departure_time DESC NULLS LAST,
             -- ties on the version columns: the greatest remaining values, column by column
             global_stop_id DESC NULLS LAST, stop_name DESC NULLS LAST, global_route_id DESC NULLS LAST, route_short_name DESC NULLS LAST,
             route_long_name DESC NULLS LAST, agency DESC NULLS LAST, city DESC NULLS LAST, scheduled_departure_time DESC NULLS LAST,
             is_real_time DESC NULLS LAST, trip_search_key DESC NULLS LAST, delay_seconds DESC NULLS LAST) AS rn
    FROM live_departures) WHERE rn = 1
), h AS (
  SELECT coalesce(hour(consumed_at), hour(make_timestamp(departure_time * 1000000)),
                  hour(make_timestamp(scheduled_departure_time * 1000000))) AS hour,
         is_real_time, delay_seconds
  FROM staged
)
SELECT CAST(hour AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE is_real_time) AS BIGINT) AS realtime,
       CAST(count(*) FILTER (WHERE delay_seconds > 0) AS BIGINT) AS delayed,
       CAST(round(100.0 * count(*) FILTER (WHERE delay_seconds > 0) / count(*)) AS INTEGER)
         AS delayed_pct
FROM h WHERE hour IS NOT NULL GROUP BY ALL
