SELECT trade_id, version, len(contents) AS distinct_contents, files
FROM (
    SELECT
        trade_id,
        version,
        list(DISTINCT [
            status, book, trader, instrument, side, quantity, price, currency, trade_date, booked_at
        ]) AS contents,
        list_sort(list(DISTINCT _source_file)) AS files
    FROM raw_trades
    GROUP BY ALL
)
WHERE len(contents) > 1
