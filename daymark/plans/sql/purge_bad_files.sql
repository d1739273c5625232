SELECT *, if(bad_rows = 0, rows_before, 0) AS rows_after
FROM (
    SELECT
        r._load_run_id,
        _source_file,
        count(*) AS rows_before,
        count(*) FILTER (
            r.version IS NOT NULL AND t.version IS NULL
            OR r.quantity IS NOT NULL AND t.quantity IS NULL
            OR r.price IS NOT NULL AND t.price IS NULL
            OR r.trade_date IS NOT NULL AND t.trade_date IS NULL
            OR r.booked_at IS NOT NULL AND t.booked_at_utc IS NULL
        ) AS bad_rows
    FROM raw_trades AS r
    JOIN typed_trades AS t USING (_source_file, _source_row_number)
    GROUP BY ALL
)
