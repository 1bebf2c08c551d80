-- Reference usage report for runs labelled batch_aggr, per whole run, in DuckDB.
WITH runs AS (
    SELECT run_id, min(timezone('UTC', CAST(period_start_time AS TIMESTAMPTZ))) AS first_start, max(timezone('UTC', CAST(period_end_time AS TIMESTAMPTZ))) AS last_end,
           bool_or(coalesce(struct_extract(job_parameters['PROFILE'], 'value') IN ('batch_aggr'), FALSE)) AS qualifies
    FROM run_timeline
    GROUP BY run_id
),
periods AS (
    SELECT run_id, date_sub('minute', first_start, last_end) AS elapsed_run_minutes
    FROM runs WHERE qualifies
)
SELECT u.sku_name, u.billing_origin_product, u.usage_date,
       CAST(sum(u.usage_quantity) AS DECIMAL(28, 6)) AS DBUs,
       p.elapsed_run_minutes
FROM billing_usage u
JOIN periods p ON p.run_id = u.usage_metadata.job_run_id
GROUP BY u.sku_name, u.billing_origin_product, u.usage_date, p.elapsed_run_minutes
