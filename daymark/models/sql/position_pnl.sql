WITH valued AS (
    SELECT
        p.*, f.close_price_usd, f.last_price_date, f.price_age_days,
        if(p.currency = 'USD', 1, r.fx_rate)::DECIMAL(38, 10) AS usd_fx_rate,
        (f.close_price_usd * usd_fx_rate)::DECIMAL(38, 12) AS local_price,
        sum(p.cash_flow) OVER (
            PARTITION BY p.book, p.trader, p.instrument, p.currency ORDER BY p.position_date
        ) AS cumulative_cash
    FROM daily_positions AS p
    LEFT JOIN prices_filled AS f
        ON f.instrument = p.instrument AND f.calendar_date = p.position_date
    LEFT JOIN fx_rate_by_day AS r ON r.currency = p.currency AND r.trade_date = p.position_date
)
SELECT
    book, trader, instrument, currency, position_date, action, traded_quantity, cash_flow,
    shares_held, close_price_usd, usd_fx_rate,
    local_price::DECIMAL(38, 6) AS close_price,
    last_price_date, price_age_days,
    (shares_held * local_price)::DECIMAL(38, 6) AS market_value,
    cumulative_cash,
    (shares_held * local_price + cumulative_cash::DECIMAL(38, 12))::DECIMAL(38, 6) AS pnl
FROM valued
