WITH paired AS (
    SELECT
        book, currency, position_date,
        pnl - if(row_number() OVER days = 1, 0, lag(pnl) OVER days) AS total,
        lag(shares_held) OVER days * (close_price_usd - lag(close_price_usd) OVER days)
            * lag(usd_fx_rate) OVER days AS by_price,
        lag(shares_held) OVER days * close_price_usd
            * (usd_fx_rate - lag(usd_fx_rate) OVER days) AS by_rate
    FROM position_pnl
    WINDOW days AS (PARTITION BY book, trader, instrument, currency ORDER BY position_date)
)
SELECT
    book, currency, position_date,
    coalesce(sum(total), 0)::DECIMAL(38, 2) AS pnl_change,
    coalesce(sum(by_price) FILTER (total IS NOT NULL), 0)::DECIMAL(38, 2) AS price_effect,
    coalesce(sum(by_rate) FILTER (total IS NOT NULL), 0)::DECIMAL(38, 2) AS fx_effect,
    pnl_change - price_effect - fx_effect AS trading_effect,
    count(*) - count(total) AS unvalued_positions
FROM paired
GROUP BY book, currency, position_date
