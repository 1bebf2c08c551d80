-- Reference trips per landed folder and months from pick-up to folder, in DuckDB.
WITH trips AS (
    -- Raw trips with pick-up read as a UTC wall-clock timestamp.
    SELECT puYear, puMonth, timezone('UTC', CAST(tpepPickupDateTime AS TIMESTAMPTZ)) AS tpepPickupDateTime
    FROM yellow_trips
)
SELECT puYear, puMonth,
       CAST(puYear * 12 + puMonth - (year(tpepPickupDateTime) * 12 + month(tpepPickupDateTime)) AS INTEGER) AS lag_months,
       CAST(count(*) AS BIGINT) AS trip_count
FROM trips
GROUP BY ALL
