SELECT trade_id, 'book' AS column_name, book AS missing_value
FROM trades_current
ANTI JOIN books USING (book)
WHERE book IS NOT NULL
UNION ALL
SELECT trade_id, 'instrument', instrument
FROM trades_current
ANTI JOIN prices_daily ON ticker = instrument
WHERE instrument IS NOT NULL
