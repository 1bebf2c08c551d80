-- Reference table after refreshing 2014's first half, then its overlapping second half, in DuckDB.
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
win1 AS (
    SELECT * FROM fact
    WHERE tpepPickupDateTime >= TIMESTAMP '2014-01-01' AND tpepPickupDateTime < TIMESTAMP '2014-07-01'
),
src1 AS (
    SELECT puYear, puMonth,
           avg((fareAmount + tollsAmount + mtaTax) / NULLIF(tripDistance, 0)) AS cost_per_mile
    FROM win1
    WHERE tripDistance > 0
    GROUP BY ALL
),
win2 AS (
    SELECT * FROM fact
    WHERE tpepPickupDateTime >= TIMESTAMP '2014-06-15' AND tpepPickupDateTime < TIMESTAMP '2015-01-01'
),
src2 AS (
    SELECT puYear, puMonth,
           avg((fareAmount + tollsAmount + mtaTax) / NULLIF(tripDistance, 0)) AS cost_per_mile
    FROM win2
    WHERE tripDistance > 0
    GROUP BY ALL
),
merged AS (
    -- Matched stored rows take the source measures; unmatched source rows are added once.
    SELECT t.puYear, t.puMonth, CASE WHEN s._hit THEN s.cost_per_mile ELSE t.cost_per_mile END AS cost_per_mile
    FROM src1 t LEFT JOIN (SELECT *, TRUE AS _hit FROM src2) s ON t.puYear = s.puYear AND t.puMonth = s.puMonth
    UNION ALL
    SELECT s.puYear, s.puMonth, s.cost_per_mile
    FROM src2 s
    WHERE NOT EXISTS (SELECT 1 FROM src1 t WHERE t.puYear = s.puYear AND t.puMonth = s.puMonth)
)
SELECT puYear, puMonth, cost_per_mile
FROM merged
