SELECT
    (row_number() OVER (ORDER BY started_at DESC, run_id))::INT AS recency,
    * EXCLUDE (finished_at, copy_results)
FROM load_runs
QUALIFY recency <= 10
