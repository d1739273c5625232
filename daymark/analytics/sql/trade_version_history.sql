SELECT
    trade_id, version, status, valid_from, valid_to, is_latest,
    [name FOR name IN map_keys(fields)
        IF earlier IS NOT NULL AND fields[name] IS DISTINCT FROM earlier[name]] AS changed_fields
FROM (
    SELECT
        trade_id, version, status,
        booked_at_utc AS valid_from,
        lead(booked_at_utc) OVER by_version AS valid_to,
        lead(version) OVER by_version IS NULL AS is_latest,
        MAP {
            'book': book, 'trader': trader, 'instrument': instrument, 'side': side,
            'quantity': quantity::VARCHAR, 'price': price::VARCHAR, 'currency': currency,
            'trade_date': trade_date::VARCHAR
        } AS fields,
        lag(fields) OVER by_version AS earlier
    FROM trade_versions
    WHERE trade_id IS NOT NULL AND version IS NOT NULL
    WINDOW by_version AS (PARTITION BY trade_id ORDER BY version)
)
