-- Compares with a table `stored`, which the enclosing statement provides.
SELECT
    ticker,
    trade_date,
    ((SELECT max(trade_date) FROM stored) - trade_date)::INT AS age_days,
    CASE WHEN s.ticker IS NULL THEN 'missing_in_table'
        WHEN f.ticker IS NULL THEN 'missing_in_source' ELSE 'value_changed' END AS difference,
    s.open_price AS stored_open_price, f.open_price AS source_open_price,
    s.high_price AS stored_high_price, f.high_price AS source_high_price,
    s.low_price AS stored_low_price, f.low_price AS source_low_price,
    s.close_price AS stored_close_price, f.close_price AS source_close_price,
    s.volume AS stored_volume, f.volume AS source_volume
FROM stored AS s
FULL JOIN prices_daily AS f USING (ticker, trade_date)
WHERE ticker IS NOT NULL AND age_days BETWEEN 0 AND 90
    AND (s.open_price, s.high_price, s.low_price, s.close_price, s.volume)
    IS DISTINCT FROM (f.open_price, f.high_price, f.low_price, f.close_price, f.volume)
