SELECT
    book, trader, instrument, currency,
    day AS position_date,
    CASE sign(sum(n.traded_quantity) FILTER (trade_date = day))
        WHEN 1 THEN 'BUY' WHEN -1 THEN 'SELL' WHEN 0 THEN 'MIXED' ELSE 'HOLD' END AS action,
    coalesce(sum(n.traded_quantity) FILTER (trade_date = day), 0) AS traded_quantity,
    coalesce(sum(n.cash_flow) FILTER (trade_date = day), 0) AS cash_flow,
    coalesce(sum(n.traded_quantity) FILTER (on_calendar), 0) AS shares_held
FROM (
    SELECT *, trade_date IN (SELECT day FROM trading_days) AS on_calendar FROM net_trades_daily
) AS n
JOIN trading_days ON trade_date <= day
GROUP BY book, trader, instrument, currency, day
