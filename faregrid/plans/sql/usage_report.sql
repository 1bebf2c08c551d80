-- Reference usage report for runs labelled batch_aggr, per run period, in DuckDB.
WITH periods AS (
    SELECT run_id, date_sub('minute', timezone('UTC', CAST(period_start_time AS TIMESTAMPTZ)), timezone('UTC', CAST(period_end_time AS TIMESTAMPTZ))) AS elapsed_run_minutes
    FROM run_timeline
    WHERE struct_extract(job_parameters['PROFILE'], 'value') IN ('batch_aggr')
)
SELECT u.sku_name, u.billing_origin_product, u.usage_date,
       CAST(sum(u.usage_quantity) AS DECIMAL(28, 6)) AS DBUs,
       p.elapsed_run_minutes
FROM billing_usage u
JOIN periods p ON p.run_id = u.usage_metadata.job_run_id
GROUP BY u.sku_name, u.billing_origin_product, u.usage_date, p.elapsed_run_minutes
