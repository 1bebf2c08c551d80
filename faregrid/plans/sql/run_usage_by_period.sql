-- Reference sharing of usage among run periods, pairing every record with all periods of its run, in DuckDB.
WITH periods AS (
    SELECT run_id, period_start_time, max(period_end_time) AS period_end_time FROM run_timeline GROUP BY ALL
),
used AS (
    SELECT record_id, usage_metadata.job_run_id AS run_id, CAST(usage_quantity * 1000000 AS HUGEINT) AS units,
           epoch_us(usage_start_time) AS used_from, epoch_us(usage_end_time) AS used_to
    FROM billing_usage WHERE usage_metadata.job_run_id IS NOT NULL
),
pairs AS (
    SELECT u.record_id, u.run_id, u.units, p.period_start_time, p.period_end_time,
           least(used_to, epoch_us(period_end_time)) - greatest(used_from, epoch_us(period_start_time)) AS overlap
    FROM used AS u JOIN periods AS p USING (run_id)
),
shares AS (
    SELECT *, sign(units) * (abs(units) * overlap // sum(overlap) OVER (PARTITION BY record_id)) AS share,
           row_number() OVER (PARTITION BY record_id ORDER BY period_start_time DESC) = 1 AS is_last
    FROM pairs WHERE overlap > 0
),
whole AS (
    SELECT run_id, period_start_time, period_end_time,
           share + CASE WHEN is_last THEN units - sum(share) OVER (PARTITION BY record_id) ELSE 0 END AS share
    FROM shares
    UNION ALL
    SELECT run_id, NULL, NULL, units FROM used WHERE record_id NOT IN (SELECT record_id FROM shares)
)
SELECT run_id, timezone('UTC', CAST(period_start_time AS TIMESTAMPTZ)) AS period_start_time,
       timezone('UTC', CAST(period_end_time AS TIMESTAMPTZ)) AS period_end_time,
       CAST(CAST(sum(share) AS DECIMAL(28,0)) * 0.000001 AS DECIMAL(28,6)) AS DBUs
FROM whole GROUP BY ALL
