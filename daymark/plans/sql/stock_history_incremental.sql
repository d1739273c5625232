WITH priced AS (FROM prices_incremental_merge WHERE close_price IS NOT NULL),
upserted AS (
    SELECT * EXCLUDE is_new
    FROM (
        SELECT *, false AS is_new FROM prior_stock_history
        UNION ALL
        SELECT
            p.* EXCLUDE volume,
            eur.fx_rate, (p.close_price * eur.fx_rate)::DECIMAL(38, 4),
            gbp.fx_rate, (p.close_price * gbp.fx_rate)::DECIMAL(38, 4),
            p.volume, true
        FROM priced AS p
        ASOF LEFT JOIN (FROM rate_history WHERE currency = 'EUR') AS eur
            ON p.trade_date >= eur.rate_date
        ASOF LEFT JOIN (FROM rate_history WHERE currency = 'GBP') AS gbp
            ON p.trade_date >= gbp.rate_date
        WHERE p.trade_date + 30 >= ALL (SELECT DISTINCT trade_date FROM prior_stock_history)
    )
    QUALIFY is_new = max(is_new) OVER (PARTITION BY ticker, trade_date)
)
FROM upserted AS h
WHERE h.trade_date + 60 < (SELECT max(trade_date) FROM upserted) OR EXISTS (
    FROM priced AS p WHERE p.ticker IS NOT DISTINCT FROM h.ticker AND p.trade_date = h.trade_date
)
