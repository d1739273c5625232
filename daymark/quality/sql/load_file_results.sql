SELECT run_id, (place - 1)::INT AS position, run_status, result.*
FROM (
    SELECT
        run_id,
        status AS run_status,
        unnest(copy_results) AS result,
        generate_subscripts(copy_results, 1) AS place
    FROM load_runs
)
