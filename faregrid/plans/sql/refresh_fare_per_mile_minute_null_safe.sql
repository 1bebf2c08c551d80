-- Reference stored fare rates after one null-safe 2014 upsert, in DuckDB.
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
stored AS (
    SELECT puLocationId, doLocationId, timezone('UTC', CAST(trip_hour AS TIMESTAMPTZ)) AS trip_hour, avg_fare_per_mile, avg_fare_per_minute FROM zone_pair_hour_fares
),
win1 AS (
    SELECT * FROM fact
    WHERE tpepPickupDateTime >= TIMESTAMP '2014-01-01' AND tpepPickupDateTime < TIMESTAMP '2015-01-01'
),
src1 AS (
    SELECT puLocationId, doLocationId, trip_hour,
           avg(fareAmount / NULLIF(tripDistance, 0)) AS avg_fare_per_mile,
           avg(fareAmount / NULLIF(round(tripDuration / 60, 6), 0)) AS avg_fare_per_minute
    FROM win1
    GROUP BY ALL
),
merged1 AS (
    -- Matched stored rows take the source measures; unmatched source rows are added once.
    SELECT t.puLocationId, t.doLocationId, t.trip_hour, CASE WHEN s._hit THEN s.avg_fare_per_mile ELSE t.avg_fare_per_mile END AS avg_fare_per_mile, CASE WHEN s._hit THEN s.avg_fare_per_minute ELSE t.avg_fare_per_minute END AS avg_fare_per_minute
    FROM stored t LEFT JOIN (SELECT *, TRUE AS _hit FROM src1) s ON t.puLocationId IS NOT DISTINCT FROM s.puLocationId AND t.doLocationId IS NOT DISTINCT FROM s.doLocationId AND t.trip_hour IS NOT DISTINCT FROM s.trip_hour
    UNION ALL
    SELECT s.puLocationId, s.doLocationId, s.trip_hour, s.avg_fare_per_mile, s.avg_fare_per_minute
    FROM src1 s
    WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.puLocationId IS NOT DISTINCT FROM s.puLocationId AND t.doLocationId IS NOT DISTINCT FROM s.doLocationId AND t.trip_hour IS NOT DISTINCT FROM s.trip_hour)
)
SELECT puLocationId, doLocationId, trip_hour, avg_fare_per_mile, avg_fare_per_minute
FROM merged1
