SELECT
    h.* EXCLUDE volume,
    chf.fx_rate AS usd_chf_rate,
    (h.close_price_usd * chf.fx_rate)::DECIMAL(38, 4) AS close_price_chf,
    h.volume
FROM stock_history AS h
ASOF LEFT JOIN (
    SELECT rate_date, max(fx_rate) AS fx_rate
    FROM usd_quotes
    WHERE quote_currency = 'CHF' AND fx_rate IS NOT NULL
    GROUP BY rate_date
) AS chf ON h.trade_date >= chf.rate_date
