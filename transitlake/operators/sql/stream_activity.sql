-- Whether the live stream is flowing, as of 2026-03-30 00:00 UTC, over all staged rows.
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
SELECT CAST(NULL AS VARCHAR) AS city, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE consumed_at BETWEEN TIMESTAMP '2026-03-29 23:00:00'
                                                   AND TIMESTAMP '2026-03-30 00:00:00') AS BIGINT)
         AS last_hour,
       max(consumed_at) AS latest_load,
       count(*) FILTER (WHERE consumed_at BETWEEN TIMESTAMP '2026-03-29 23:00:00'
                                              AND TIMESTAMP '2026-03-30 00:00:00') > 0 AS active
FROM staged
