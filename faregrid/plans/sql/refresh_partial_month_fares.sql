-- Reference stored fare totals after 2014, then 2014-06-15..20, in DuckDB.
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
    SELECT vendorID, puYear, puMonth, total_fare FROM vendor_month_fare_totals
),
win1 AS (
    SELECT * FROM fact
    WHERE tpepPickupDateTime >= TIMESTAMP '2014-01-01' AND tpepPickupDateTime < TIMESTAMP '2015-01-01'
),
src1 AS (
    SELECT vendorID, puYear, puMonth,
           sum(fareAmount) AS total_fare
    FROM win1
    GROUP BY ALL
),
merged1 AS (
    -- Matched stored rows take the source measures; unmatched source rows are added once.
    SELECT t.vendorID, t.puYear, t.puMonth, CASE WHEN s._hit THEN s.total_fare ELSE t.total_fare END AS total_fare
    FROM stored t LEFT JOIN (SELECT *, TRUE AS _hit FROM src1) s ON t.vendorID = s.vendorID AND t.puYear = s.puYear AND t.puMonth = s.puMonth
    UNION ALL
    SELECT s.vendorID, s.puYear, s.puMonth, s.total_fare
    FROM src1 s
    WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.vendorID = s.vendorID AND t.puYear = s.puYear AND t.puMonth = s.puMonth)
),
win2 AS (
    SELECT * FROM fact
    WHERE tpepPickupDateTime >= TIMESTAMP '2014-06-15' AND tpepPickupDateTime < TIMESTAMP '2014-06-21'
),
src2 AS (
    SELECT vendorID, puYear, puMonth,
           sum(fareAmount) AS total_fare
    FROM win2
    GROUP BY ALL
),
merged2 AS (
    -- Matched stored rows take the source measures; unmatched source rows are added once.
    SELECT t.vendorID, t.puYear, t.puMonth, CASE WHEN s._hit THEN s.total_fare ELSE t.total_fare END AS total_fare
    FROM merged1 t LEFT JOIN (SELECT *, TRUE AS _hit FROM src2) s ON t.vendorID = s.vendorID AND t.puYear = s.puYear AND t.puMonth = s.puMonth
    UNION ALL
    SELECT s.vendorID, s.puYear, s.puMonth, s.total_fare
    FROM src2 s
    WHERE NOT EXISTS (SELECT 1 FROM merged1 t WHERE t.vendorID = s.vendorID AND t.puYear = s.puYear AND t.puMonth = s.puMonth)
)
SELECT vendorID, puYear, puMonth, total_fare
FROM merged2
