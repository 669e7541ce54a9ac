-- Distinct timetable agencies and live cities for filter menus.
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
SELECT DISTINCT 'agency' AS "column",
       CASE WHEN regexp_extract(source_file, 'gtfs/([^/]+)', 1) <> ''
            THEN regexp_extract(source_file, 'gtfs/([^/]+)', 1) ELSE 'UNKNOWN' END AS value
FROM gtfs_routes WHERE route_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'city' AS "column", city AS value
FROM staged WHERE city IS NOT NULL AND city <> ''
