SELECT
    run_id, file, raw_rows, logged_rows,
    CASE WHEN logged_rows IS NULL THEN 'not_in_log'
        WHEN logged_rows = coalesce(raw_rows, 0) THEN 'ok'
        WHEN raw_rows IS NULL THEN 'not_in_raw'
        ELSE 'count_differs' END AS verdict
FROM (
    SELECT _load_run_id AS run_id, _source_file AS file, count(*) AS raw_rows
    FROM raw_trades
    GROUP BY ALL
)
FULL JOIN (
    SELECT run_id, file, coalesce(sum(rows_loaded), 0)::BIGINT AS logged_rows
    FROM load_file_results
    WHERE file IS NOT NULL AND upper(status) IN ('LOADED', 'PARTIALLY_LOADED')
    GROUP BY ALL
) USING (run_id, file)
