SELECT *, count(*) OVER (PARTITION BY trade_id, version) AS times_loaded
FROM typed_trades
QUALIFY row_number() OVER (
    PARTITION BY trade_id, version ORDER BY _loaded_at, _source_file, _source_row_number
) = 1
