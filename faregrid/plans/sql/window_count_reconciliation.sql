-- Reference trip-count reconciliation for 2014, in DuckDB.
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
win AS (
    SELECT * FROM fact
    WHERE tpepPickupDateTime >= TIMESTAMP '2014-01-01' AND tpepPickupDateTime < TIMESTAMP '2015-01-01'
),
by_hour AS (
    SELECT trip_date, pickup_hour,
           CAST(count(*) AS BIGINT) AS trip_count
    FROM win
    GROUP BY ALL
),
per_vendor AS (
    SELECT vendorID, trip_date,
           CAST(count(*) AS BIGINT) AS trip_count
    FROM win
    GROUP BY ALL
),
pickup_zone AS (
    SELECT puLocationId, trip_date, trip_hour,
           CAST(count(*) AS BIGINT) AS trip_count
    FROM win
    GROUP BY ALL
),
ride_type AS (
    SELECT trip_date, trip_hour, CASE WHEN passengerCount = 1 THEN 'Single' ELSE 'Group' END AS ride_type,
           CAST(count(*) AS BIGINT) AS trip_count
    FROM win
    GROUP BY ALL
)
SELECT CAST((SELECT count(*) FROM win) AS BIGINT) AS window_trips,
       CAST((SELECT coalesce(sum(trip_count), 0) FROM by_hour) AS BIGINT) AS by_hour_total,
       CAST((SELECT coalesce(sum(trip_count), 0) FROM per_vendor) AS BIGINT) AS per_vendor_total,
       CAST((SELECT coalesce(sum(trip_count), 0) FROM pickup_zone) AS BIGINT) AS pickup_zone_total,
       CAST((SELECT coalesce(sum(trip_count), 0) FROM ride_type) AS BIGINT) AS ride_type_total
