-- Reference stored vendor-day counts after two 2014 upserts, in DuckDB.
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
    SELECT vendorID, trip_date, trip_count FROM vendor_day_trip_counts
),
win1 AS (
    SELECT * FROM fact
    WHERE tpepPickupDateTime >= TIMESTAMP '2014-01-01' AND tpepPickupDateTime < TIMESTAMP '2015-01-01'
),
src1 AS (
    SELECT vendorID, trip_date,
           CAST(count(*) AS BIGINT) AS trip_count
    FROM win1
    GROUP BY ALL
),
merged1 AS (
    -- Matched stored rows take the source measures; unmatched source rows are added once.
    SELECT t.vendorID, t.trip_date, CASE WHEN s._hit THEN s.trip_count ELSE t.trip_count END AS trip_count
    FROM stored t LEFT JOIN (SELECT *, TRUE AS _hit FROM src1) s ON t.vendorID = s.vendorID AND t.trip_date = s.trip_date
    UNION ALL
    SELECT s.vendorID, s.trip_date, s.trip_count
    FROM src1 s
    WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.vendorID = s.vendorID AND t.trip_date = s.trip_date)
),
win2 AS (
    SELECT * FROM fact
    WHERE tpepPickupDateTime >= TIMESTAMP '2014-01-01' AND tpepPickupDateTime < TIMESTAMP '2015-01-01'
),
src2 AS (
    SELECT vendorID, trip_date,
           CAST(count(*) AS BIGINT) AS trip_count
    FROM win2
    GROUP BY ALL
),
merged2 AS (
    -- Matched stored rows take the source measures; unmatched source rows are added once.
    SELECT t.vendorID, t.trip_date, CASE WHEN s._hit THEN s.trip_count ELSE t.trip_count END AS trip_count
    FROM merged1 t LEFT JOIN (SELECT *, TRUE AS _hit FROM src2) s ON t.vendorID = s.vendorID AND t.trip_date = s.trip_date
    UNION ALL
    SELECT s.vendorID, s.trip_date, s.trip_count
    FROM src2 s
    WHERE NOT EXISTS (SELECT 1 FROM merged1 t WHERE t.vendorID = s.vendorID AND t.trip_date = s.trip_date)
)
SELECT vendorID, trip_date, trip_count
FROM merged2
