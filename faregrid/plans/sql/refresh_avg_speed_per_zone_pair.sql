-- Reference stored zone-pair speeds after one 2014 upsert, in DuckDB.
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
    SELECT puLocationId, doLocationId, avg_speed_mph FROM zone_pair_speeds
),
win1 AS (
    SELECT * FROM fact
    WHERE tpepPickupDateTime >= TIMESTAMP '2014-01-01' AND tpepPickupDateTime < TIMESTAMP '2015-01-01'
),
src1 AS (
    SELECT puLocationId, doLocationId,
           avg(tripDistance / round(tripDuration / 3600, 6)) AS avg_speed_mph
    FROM win1
    WHERE tripDuration > 0
    GROUP BY ALL
),
merged1 AS (
    -- Matched stored rows take the source measures; unmatched source rows are added once.
    SELECT t.puLocationId, t.doLocationId, CASE WHEN s._hit THEN s.avg_speed_mph ELSE t.avg_speed_mph END AS avg_speed_mph
    FROM stored t LEFT JOIN (SELECT *, TRUE AS _hit FROM src1) s ON t.puLocationId = s.puLocationId AND t.doLocationId = s.doLocationId
    UNION ALL
    SELECT s.puLocationId, s.doLocationId, s.avg_speed_mph
    FROM src1 s
    WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.puLocationId = s.puLocationId AND t.doLocationId = s.doLocationId)
)
SELECT puLocationId, doLocationId, avg_speed_mph
FROM merged1
