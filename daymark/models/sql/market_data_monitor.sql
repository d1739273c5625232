SELECT
    trade_date,
    count(*) AS tickers_received,
    count(*) - count(close_price) AS tickers_missing_close,
    count(volume) FILTER (close_price IS NULL) AS tickers_volume_only,
    (count(*) - count(close_price)) / count(*) AS share_missing_close,
    count(*) - lag(count(*)) OVER (ORDER BY trade_date) AS tickers_received_change,
    lead(trade_date) OVER (ORDER BY trade_date) IS NULL AS is_latest_day
FROM prices_daily
GROUP BY trade_date
