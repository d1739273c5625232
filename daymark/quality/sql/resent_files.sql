SELECT
    file,
    first_value(file) OVER (PARTITION BY content ORDER BY loaded_at, file) AS original_file,
    len(content) AS row_count
FROM (
    SELECT
        _source_file AS file,
        min(_loaded_at) AS loaded_at,
        list([
            _source_row_number::VARCHAR, trade_id, version, status, book, trader, instrument,
            side, quantity, price, currency, trade_date, booked_at
        ] ORDER BY _source_row_number) AS content
    FROM raw_trades
    GROUP BY _source_file
)
QUALIFY file <> original_file
