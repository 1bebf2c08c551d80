-- Reference search for stored summary rows that no longer agree with the trips, in DuckDB.
WITH trips AS (
    -- Raw trips with pick-up and drop-off read as UTC wall-clock timestamps.
    SELECT vendorID, timezone('UTC', CAST(tpepPickupDateTime AS TIMESTAMPTZ)) AS tpepPickupDateTime, timezone('UTC', CAST(tpepDropoffDateTime AS TIMESTAMPTZ)) AS tpepDropoffDateTime, passengerCount, tripDistance, puLocationId, doLocationId, startLon, startLat, endLon, endLat, rateCodeId, storeAndFwdFlag, paymentType, fareAmount, extra, mtaTax, improvementSurcharge, tipAmount, tollsAmount, totalAmount, puMonth, puYear
    FROM yellow_trips
),
fact AS (
    SELECT *,
           date_sub('minute', tpepPickupDateTime, tpepDropoffDateTime) AS tripDuration,
           CAST(tpepPickupDateTime AS DATE) AS trip_date,
           date_trunc('hour', tpepPickupDateTime) AS trip_hour,
           CAST(hour(tpepPickupDateTime) AS INTEGER) AS pickup_hour
    FROM trips
),
fresh_0 AS (
    SELECT vendorID, trip_date, count(*) AS trip_count
    FROM fact WHERE tpepPickupDateTime IS NOT NULL AND TRUE
    GROUP BY ALL
),
stored_0 AS (
    SELECT vendorID, trip_date, trip_count FROM vendor_day_trip_counts
),
fresh_1 AS (
    SELECT vendorID, puYear, puMonth, sum(fareAmount) AS total_fare
    FROM fact WHERE tpepPickupDateTime IS NOT NULL AND TRUE
    GROUP BY ALL
),
stored_1 AS (
    SELECT vendorID, puYear, puMonth, total_fare FROM vendor_month_fare_totals
),
fresh_2 AS (
    SELECT puLocationId, doLocationId, avg(tripDistance / round(tripDuration / 3600, 6)) AS avg_speed_mph
    FROM fact WHERE tpepPickupDateTime IS NOT NULL AND tripDuration > 0
    GROUP BY ALL
),
stored_2 AS (
    SELECT puLocationId, doLocationId, avg_speed_mph FROM zone_pair_speeds
),
fresh_3 AS (
    SELECT puLocationId, doLocationId, trip_hour, avg(fareAmount / NULLIF(tripDistance, 0)) AS avg_fare_per_mile, avg(fareAmount / NULLIF(round(tripDuration / 60, 6), 0)) AS avg_fare_per_minute
    FROM fact WHERE tpepPickupDateTime IS NOT NULL AND TRUE
    GROUP BY ALL
),
stored_3 AS (
    SELECT puLocationId, doLocationId, timezone('UTC', CAST(trip_hour AS TIMESTAMPTZ)) AS trip_hour, avg_fare_per_mile, avg_fare_per_minute FROM zone_pair_hour_fares
)
SELECT 'vendor_day_trip_counts' AS stored_table, f.vendorID, f.trip_date, CAST(NULL AS INTEGER) AS puYear, CAST(NULL AS INTEGER) AS puMonth, CAST(NULL AS VARCHAR) AS puLocationId, CAST(NULL AS VARCHAR) AS doLocationId, CAST(NULL AS TIMESTAMP) AS trip_hour, 'missing' AS problem, CAST(0 AS BIGINT) AS stored_rows
FROM fresh_0 AS f WHERE NOT EXISTS (SELECT 1 FROM stored_0 AS s WHERE s.vendorID IS NOT DISTINCT FROM f.vendorID AND s.trip_date IS NOT DISTINCT FROM f.trip_date)
UNION ALL
SELECT 'vendor_day_trip_counts', s.vendorID, s.trip_date, CAST(NULL AS INTEGER) AS puYear, CAST(NULL AS INTEGER) AS puMonth, CAST(NULL AS VARCHAR) AS puLocationId, CAST(NULL AS VARCHAR) AS doLocationId, CAST(NULL AS TIMESTAMP) AS trip_hour, 'repeated', count(*)
FROM stored_0 AS s GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'vendor_day_trip_counts', s.vendorID, s.trip_date, CAST(NULL AS INTEGER) AS puYear, CAST(NULL AS INTEGER) AS puMonth, CAST(NULL AS VARCHAR) AS puLocationId, CAST(NULL AS VARCHAR) AS doLocationId, CAST(NULL AS TIMESTAMP) AS trip_hour, 'outdated', count(*)
FROM stored_0 AS s JOIN fresh_0 AS f ON s.vendorID IS NOT DISTINCT FROM f.vendorID AND s.trip_date IS NOT DISTINCT FROM f.trip_date
GROUP BY ALL HAVING bool_or(coalesce((s.trip_count IS NULL) <> (f.trip_count IS NULL) OR abs(s.trip_count - f.trip_count) > 0.005, FALSE))
UNION ALL
SELECT 'vendor_month_fare_totals' AS stored_table, f.vendorID, CAST(NULL AS DATE) AS trip_date, f.puYear, f.puMonth, CAST(NULL AS VARCHAR) AS puLocationId, CAST(NULL AS VARCHAR) AS doLocationId, CAST(NULL AS TIMESTAMP) AS trip_hour, 'missing' AS problem, CAST(0 AS BIGINT) AS stored_rows
FROM fresh_1 AS f WHERE NOT EXISTS (SELECT 1 FROM stored_1 AS s WHERE s.vendorID IS NOT DISTINCT FROM f.vendorID AND s.puYear IS NOT DISTINCT FROM f.puYear AND s.puMonth IS NOT DISTINCT FROM f.puMonth)
UNION ALL
SELECT 'vendor_month_fare_totals', s.vendorID, CAST(NULL AS DATE) AS trip_date, s.puYear, s.puMonth, CAST(NULL AS VARCHAR) AS puLocationId, CAST(NULL AS VARCHAR) AS doLocationId, CAST(NULL AS TIMESTAMP) AS trip_hour, 'repeated', count(*)
FROM stored_1 AS s GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'vendor_month_fare_totals', s.vendorID, CAST(NULL AS DATE) AS trip_date, s.puYear, s.puMonth, CAST(NULL AS VARCHAR) AS puLocationId, CAST(NULL AS VARCHAR) AS doLocationId, CAST(NULL AS TIMESTAMP) AS trip_hour, 'outdated', count(*)
FROM stored_1 AS s JOIN fresh_1 AS f ON s.vendorID IS NOT DISTINCT FROM f.vendorID AND s.puYear IS NOT DISTINCT FROM f.puYear AND s.puMonth IS NOT DISTINCT FROM f.puMonth
GROUP BY ALL HAVING bool_or(coalesce((s.total_fare IS NULL) <> (f.total_fare IS NULL) OR abs(s.total_fare - f.total_fare) > 0.005, FALSE))
UNION ALL
SELECT 'zone_pair_speeds' AS stored_table, CAST(NULL AS VARCHAR) AS vendorID, CAST(NULL AS DATE) AS trip_date, CAST(NULL AS INTEGER) AS puYear, CAST(NULL AS INTEGER) AS puMonth, f.puLocationId, f.doLocationId, CAST(NULL AS TIMESTAMP) AS trip_hour, 'missing' AS problem, CAST(0 AS BIGINT) AS stored_rows
FROM fresh_2 AS f WHERE NOT EXISTS (SELECT 1 FROM stored_2 AS s WHERE s.puLocationId IS NOT DISTINCT FROM f.puLocationId AND s.doLocationId IS NOT DISTINCT FROM f.doLocationId)
UNION ALL
SELECT 'zone_pair_speeds', CAST(NULL AS VARCHAR) AS vendorID, CAST(NULL AS DATE) AS trip_date, CAST(NULL AS INTEGER) AS puYear, CAST(NULL AS INTEGER) AS puMonth, s.puLocationId, s.doLocationId, CAST(NULL AS TIMESTAMP) AS trip_hour, 'repeated', count(*)
FROM stored_2 AS s GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'zone_pair_speeds', CAST(NULL AS VARCHAR) AS vendorID, CAST(NULL AS DATE) AS trip_date, CAST(NULL AS INTEGER) AS puYear, CAST(NULL AS INTEGER) AS puMonth, s.puLocationId, s.doLocationId, CAST(NULL AS TIMESTAMP) AS trip_hour, 'outdated', count(*)
FROM stored_2 AS s JOIN fresh_2 AS f ON s.puLocationId IS NOT DISTINCT FROM f.puLocationId AND s.doLocationId IS NOT DISTINCT FROM f.doLocationId
GROUP BY ALL HAVING bool_or(coalesce((s.avg_speed_mph IS NULL) <> (f.avg_speed_mph IS NULL) OR abs(s.avg_speed_mph - f.avg_speed_mph) > 0.005, FALSE))
UNION ALL
SELECT 'zone_pair_hour_fares' AS stored_table, CAST(NULL AS VARCHAR) AS vendorID, CAST(NULL AS DATE) AS trip_date, CAST(NULL AS INTEGER) AS puYear, CAST(NULL AS INTEGER) AS puMonth, f.puLocationId, f.doLocationId, f.trip_hour, 'missing' AS problem, CAST(0 AS BIGINT) AS stored_rows
FROM fresh_3 AS f WHERE NOT EXISTS (SELECT 1 FROM stored_3 AS s WHERE s.puLocationId IS NOT DISTINCT FROM f.puLocationId AND s.doLocationId IS NOT DISTINCT FROM f.doLocationId AND s.trip_hour IS NOT DISTINCT FROM f.trip_hour)
UNION ALL
SELECT 'zone_pair_hour_fares', CAST(NULL AS VARCHAR) AS vendorID, CAST(NULL AS DATE) AS trip_date, CAST(NULL AS INTEGER) AS puYear, CAST(NULL AS INTEGER) AS puMonth, s.puLocationId, s.doLocationId, s.trip_hour, 'repeated', count(*)
FROM stored_3 AS s GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'zone_pair_hour_fares', CAST(NULL AS VARCHAR) AS vendorID, CAST(NULL AS DATE) AS trip_date, CAST(NULL AS INTEGER) AS puYear, CAST(NULL AS INTEGER) AS puMonth, s.puLocationId, s.doLocationId, s.trip_hour, 'outdated', count(*)
FROM stored_3 AS s JOIN fresh_3 AS f ON s.puLocationId IS NOT DISTINCT FROM f.puLocationId AND s.doLocationId IS NOT DISTINCT FROM f.doLocationId AND s.trip_hour IS NOT DISTINCT FROM f.trip_hour
GROUP BY ALL HAVING bool_or(coalesce((s.avg_fare_per_mile IS NULL) <> (f.avg_fare_per_mile IS NULL) OR abs(s.avg_fare_per_mile - f.avg_fare_per_mile) > 0.005 OR (s.avg_fare_per_minute IS NULL) <> (f.avg_fare_per_minute IS NULL) OR abs(s.avg_fare_per_minute - f.avg_fare_per_minute) > 0.005, FALSE))
