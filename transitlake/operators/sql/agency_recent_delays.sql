-- Per agency, departures loaded in the seven days up to 2026-03-30 00:00 UTC.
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
SELECT agency, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE delay_seconds > 0) AS BIGINT) AS delayed,
       round(100.0 * count(*) FILTER (WHERE delay_seconds > 0) / count(*), 1) AS delayed_pct,
       round(avg(delay_seconds) FILTER (WHERE delay_seconds > 0) / 60.0, 1) AS avg_delay_minutes
FROM staged
WHERE consumed_at BETWEEN TIMESTAMP '2026-03-23 00:00:00' AND TIMESTAMP '2026-03-30 00:00:00'
GROUP BY agency
