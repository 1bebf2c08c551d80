-- Reference counts of the trips that enter each measure, in DuckDB.
WITH trips AS (
    SELECT *, date_sub('minute', tpepPickupDateTime, tpepDropoffDateTime) AS tripDuration FROM yellow_trips
)
SELECT puYear, puMonth, 'total_fare' AS measure, count(*) AS trip_count,
       count(*) FILTER (WHERE tpepPickupDateTime IS NOT NULL AND fareAmount IS NOT NULL) AS used_trips
FROM trips GROUP BY ALL
UNION ALL
SELECT puYear, puMonth, 'cost_per_mile', count(*),
       count(CASE WHEN tpepPickupDateTime IS NOT NULL AND tripDistance > 0 THEN fareAmount + tollsAmount + mtaTax END)
FROM trips GROUP BY ALL
UNION ALL
SELECT puYear, puMonth, 'avg_fare_per_mile', count(*),
       count(CASE WHEN tpepPickupDateTime IS NOT NULL THEN fareAmount / nullif(tripDistance, 0) END)
FROM trips GROUP BY ALL
UNION ALL
SELECT puYear, puMonth, 'avg_fare_per_minute', count(*),
       count(CASE WHEN tpepPickupDateTime IS NOT NULL THEN fareAmount / nullif(tripDuration, 0) END)
FROM trips GROUP BY ALL
UNION ALL
SELECT puYear, puMonth, 'avg_speed_mph', count(*),
       count(CASE WHEN tpepPickupDateTime IS NOT NULL AND tripDuration > 0 THEN tripDistance END)
FROM trips GROUP BY ALL
