-- Reference whole-group result for the groups 2014 touches, in DuckDB.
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
touched AS (
    SELECT DISTINCT puLocationId, doLocationId FROM win WHERE tripDuration > 0
),
result AS (
    SELECT puLocationId, doLocationId,
           avg(tripDistance / round(tripDuration / 3600, 6)) AS avg_speed_mph
    FROM fact f
    WHERE tripDuration > 0 AND EXISTS (SELECT 1 FROM touched t WHERE f.puLocationId IS NOT DISTINCT FROM t.puLocationId AND f.doLocationId IS NOT DISTINCT FROM t.doLocationId)
    GROUP BY ALL
)
SELECT puLocationId, doLocationId, avg_speed_mph
FROM result
