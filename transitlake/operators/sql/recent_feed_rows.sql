-- The 5000 newest live departures of the seven days up to 2026-03-30 00:00 UTC, with age.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY consumed_at DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, departure_time DESC NULLS LAST,
             -- ties on the version columns: the greatest remaining values, column by column
             global_stop_id DESC NULLS LAST, stop_name DESC NULLS LAST, global_route_id DESC NULLS LAST, route_short_name DESC NULLS LAST,
             route_long_name DESC NULLS LAST, agency DESC NULLS LAST, city DESC NULLS LAST, scheduled_departure_time DESC NULLS LAST,
             is_real_time DESC NULLS LAST, trip_search_key DESC NULLS LAST, delay_seconds DESC NULLS LAST) AS rn
    FROM live_departures) WHERE rn = 1
), feed AS (
  SELECT *, coalesce(consumed_at,
                     TRY_CAST(replace("timestamp", 'Z', '') AS TIMESTAMP)) AS loaded
  FROM staged
)
SELECT id, global_stop_id AS stop_id, stop_name,
       coalesce(nullif(route_short_name, ''), nullif(route_long_name, ''),
                nullif(global_route_id, '')) AS route_name,
       agency, scheduled_departure_time, departure_time AS actual_departure_time, delay_seconds,
       is_real_time, loaded,
       CASE WHEN loaded IS NOT NULL THEN greatest(0, CAST(floor(
         (epoch_us(TIMESTAMP '2026-03-30 00:00:00') - epoch_us(loaded)) / 1000000.0) AS BIGINT))
       END AS age_seconds
FROM feed
WHERE loaded IS NULL
   OR loaded BETWEEN TIMESTAMP '2026-03-23 00:00:00' AND TIMESTAMP '2026-03-30 00:00:00'
ORDER BY loaded DESC NULLS LAST, id ASC NULLS FIRST
LIMIT 5000
