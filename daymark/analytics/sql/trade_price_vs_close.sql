SELECT
    t.trade_id, t.instrument, t.currency, t.trade_date, t.price,
    c.trade_date AS price_date,
    c.close_price AS close_price_usd,
    u.usd_fx_rate,
    t.price / nullif(c.close_price * u.usd_fx_rate, 0) AS price_ratio
FROM trades_current AS t
ASOF LEFT JOIN closes AS c ON t.instrument = c.ticker AND t.trade_date >= c.trade_date
JOIN trade_cash_in_usd AS u ON u.trade_id IS NOT DISTINCT FROM t.trade_id
