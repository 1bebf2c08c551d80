-- Reference ranking of pick-up zones by month, in DuckDB.
WITH counts AS (
    SELECT CAST(date_trunc('month', timezone('UTC', CAST(tpepPickupDateTime AS TIMESTAMPTZ))) AS DATE) AS pickup_month, puLocationId,
           count(*) AS trip_count
    FROM yellow_trips
    WHERE tpepPickupDateTime IS NOT NULL AND puLocationId IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, (SELECT CAST(1 + count(*) AS INTEGER) FROM counts AS other
               WHERE other.pickup_month = counts.pickup_month AND other.trip_count > counts.trip_count) AS zone_rank
    FROM counts
)
SELECT r.pickup_month, r.puLocationId, r.zone_rank, r.trip_count,
       r.trip_count / (SELECT sum(trip_count) FROM counts WHERE counts.pickup_month = r.pickup_month) AS trip_share,
       b.zone_rank AS previous_rank
FROM ranked AS r
LEFT JOIN ranked AS b ON b.puLocationId = r.puLocationId AND b.pickup_month + INTERVAL 1 MONTH = r.pickup_month
WHERE r.zone_rank <= 10
