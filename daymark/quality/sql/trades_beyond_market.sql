SELECT trade_id, trade_date, (SELECT max(day) FROM trading_days) AS last_market_day
FROM trades_current
WHERE trade_date > last_market_day
