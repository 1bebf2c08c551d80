-- Reference compute units per run profile label, SKU, product and day, in DuckDB.
WITH periods AS (
    SELECT run_id, struct_extract(job_parameters['PROFILE'], 'value') AS run_name
    FROM run_timeline
)
SELECT p.run_name, u.sku_name, u.billing_origin_product, u.usage_date,
       CAST(sum(u.usage_quantity) AS DECIMAL(28, 6)) AS DBUs
FROM billing_usage u
JOIN periods p ON p.run_id = u.usage_metadata.job_run_id
GROUP BY p.run_name, u.sku_name, u.billing_origin_product, u.usage_date
