SELECT
    ticker,
    first(asset_class ORDER BY trade_date DESC) AS asset_class,
    first(primary_exchange_name ORDER BY trade_date DESC) AS primary_exchange_name,
    min(trade_date) AS first_price_date,
    max(trade_date) AS last_price_date
FROM prices_daily
GROUP BY ticker
