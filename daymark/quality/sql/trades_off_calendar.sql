SELECT
    trade_id,
    trade_date,
    (SELECT day_name FROM trading_calendar WHERE date_day = trade_date) AS day_name
FROM trades_current
WHERE trade_date < ANY (SELECT day FROM trading_days)
    AND trade_date NOT IN (SELECT day FROM trading_days)
