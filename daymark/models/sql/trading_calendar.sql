SELECT
    date_day,
    year(date_day)::INT AS calendar_year,
    date_trunc('month', date_day)::DATE AS calendar_month,
    strftime(date_day, '%a') AS day_name,
    isodow(date_day) > 5 AS is_weekend,
    count(trade_date) > 0 AS is_trading_day,
    count(trade_date) AS tickers_priced
FROM (
    SELECT unnest(generate_series(DATE '2025-01-01', max(day), INTERVAL 1 DAY))::DATE AS date_day
    FROM trading_days
)
LEFT JOIN closes ON trade_date = date_day
GROUP BY date_day
