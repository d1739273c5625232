SELECT
    wanted.instrument,
    wanted.day AS calendar_date,
    coalesce(c.trade_date = wanted.day, false) AS has_own_price,
    c.close_price AS close_price_usd,
    c.trade_date AS last_price_date,
    (wanted.day - c.trade_date)::INT AS price_age_days
FROM (
    SELECT instrument, unnest((SELECT list(day) FROM trading_days)) AS day
    FROM (SELECT DISTINCT instrument FROM trades_current WHERE instrument IS NOT NULL)
) AS wanted
ASOF LEFT JOIN closes AS c ON wanted.instrument = c.ticker AND wanted.day >= c.trade_date
