WITH cells AS (
    SELECT
        _source_file, _source_row_number, v.trade_id,
        unnest([
            'trade_id', 'version', 'status', 'book', 'trader', 'instrument',
            'side', 'quantity', 'price', 'currency', 'trade_date', 'booked_at'
        ]) AS column_name,
        unnest([
            r.trade_id, r.version, r.status, r.book, r.trader, r.instrument,
            r.side, r.quantity, r.price, r.currency, r.trade_date, r.booked_at
        ]) AS raw_value,
        unnest([
            v.trade_id, v.version::VARCHAR, v.status, v.book, v.trader, v.instrument,
            v.side, v.quantity::VARCHAR, v.price::VARCHAR, v.currency, v.trade_date::VARCHAR,
            v.booked_at_utc::VARCHAR
        ]) AS typed
    FROM trade_versions AS v
    JOIN raw_trades AS r USING (_source_file, _source_row_number)
)
SELECT
    _source_file, _source_row_number, column_name, trade_id, raw_value,
    CASE
        WHEN raw_value IS NULL THEN if(column_name = 'side', NULL, 'missing')
        WHEN typed IS NULL THEN 'malformed'
        WHEN column_name IN ('version', 'quantity', 'price') AND try_cast(typed AS DOUBLE) <= 0
            THEN 'out_of_range'
        WHEN column_name = 'status' AND typed NOT IN ('NEW', 'AMEND', 'CANCEL')
            OR column_name = 'side' AND typed NOT IN ('BUY', 'SELL') THEN 'not_accepted'
    END AS problem
FROM cells
WHERE problem IS NOT NULL
