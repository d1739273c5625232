SELECT
    * EXCLUDE (date, value),
    date AS trade_date,
    try_cast(value::VARCHAR AS DECIMAL(38, 6)) AS value
FROM price_feed
WHERE date >= DATE '2025-01-01'
