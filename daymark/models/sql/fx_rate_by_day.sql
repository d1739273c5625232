SELECT wanted.currency, wanted.day AS trade_date, known.rate_date, known.fx_rate
FROM (SELECT unnest(['EUR', 'GBP']) AS currency, day FROM trading_days) AS wanted
ASOF LEFT JOIN rate_history AS known
    ON wanted.currency = known.currency AND wanted.day >= known.rate_date
