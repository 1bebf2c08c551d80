-- Runs, their usage and mean length by the labels of each run's earliest period.
WITH periods AS (
    SELECT run_id, period_start_time, period_end_time,
           job_parameters['PROFILE']['value'] AS profile, job_parameters['PROFILE_DTL']['value'] AS profile_detail
    FROM run_timeline WHERE run_id IS NOT NULL
), runs AS (
    SELECT DISTINCT ON (run_id) run_id, profile, profile_detail,
           min(period_start_time) OVER run AS began, max(period_end_time) OVER run AS ended
    FROM periods WINDOW run AS (PARTITION BY run_id)
    ORDER BY run_id, period_start_time NULLS LAST, profile NULLS FIRST, profile_detail NULLS FIRST
), used AS (
    SELECT usage_metadata.job_run_id AS run_id, sum(usage_quantity) AS units FROM billing_usage GROUP BY ALL
)
SELECT profile, profile_detail, count(*) AS run_count, CAST(coalesce(sum(units), 0) AS DECIMAL(28, 6)) AS DBUs,
       CAST(coalesce(sum(units), 0) AS DOUBLE) / count(*) AS dbus_per_run,
       avg(trunc((epoch_us(ended) - epoch_us(began)) / 60000000)) AS avg_run_minutes
FROM runs LEFT JOIN used USING (run_id)
GROUP BY profile, profile_detail
