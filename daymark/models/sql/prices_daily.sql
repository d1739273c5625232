SELECT
    ticker,
    trade_date,
    max(asset_class) AS asset_class,
    max(primary_exchange_name) AS primary_exchange_name,
    max(value) FILTER (variable = 'pre-market_open') AS open_price,
    max(value) FILTER (variable = 'all-day_high') AS high_price,
    max(value) FILTER (variable = 'all-day_low') AS low_price,
    max(value) FILTER (variable = 'post-market_close') AS close_price,
    (max(value) FILTER (variable = 'nasdaq_volume'))::DECIMAL(38, 0) AS volume
FROM staged_prices
GROUP BY ticker, trade_date
