-- Stop-days of the daily stop-route demand mart, summed over routes, busiest first.
SELECT stop_id, date, CAST(sum(total_departures) AS BIGINT) AS total_departures,
       CAST(sum(am_peak_departures) AS BIGINT) AS am_peak_departures,
       CAST(sum(pm_peak_departures) AS BIGINT) AS pm_peak_departures,
       CAST(max(demand_intensity_score) AS INTEGER) AS max_intensity
FROM demand_mart
GROUP BY stop_id, date
ORDER BY total_departures DESC, stop_id ASC NULLS FIRST, date ASC NULLS FIRST
