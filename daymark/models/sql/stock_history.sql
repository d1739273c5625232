SELECT
    p.* EXCLUDE (close_price, volume),
    p.close_price AS close_price_usd,
    eur.fx_rate AS usd_eur_rate,
    (p.close_price * eur.fx_rate)::DECIMAL(38, 4) AS close_price_eur,
    gbp.fx_rate AS usd_gbp_rate,
    (p.close_price * gbp.fx_rate)::DECIMAL(38, 4) AS close_price_gbp,
    p.volume
FROM prices_daily AS p
JOIN fx_rate_by_day AS eur ON eur.trade_date = p.trade_date AND eur.currency = 'EUR'
JOIN fx_rate_by_day AS gbp ON gbp.trade_date = p.trade_date AND gbp.currency = 'GBP'
WHERE p.close_price IS NOT NULL
