SELECT
    instrument, currency, position_date,
    max(last_price_date) AS last_price_date,
    max(price_age_days) AS price_age_days,
    count(*) AS open_positions,
    count(DISTINCT book) AS book_count,
    sum(market_value)::DECIMAL(38, 2) AS market_value
FROM position_pnl
WHERE price_age_days > 5 AND shares_held <> 0
GROUP BY instrument, currency, position_date
