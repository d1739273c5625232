SELECT
    book, desk_name, currency, position_date,
    sum(p.market_value)::DECIMAL(38, 2) AS market_value,
    sum(p.cumulative_cash)::DECIMAL(38, 2) AS cumulative_cash,
    sum(p.pnl)::DECIMAL(38, 2) AS pnl,
    (
        sum(p.pnl) - lag(sum(p.pnl)) OVER (PARTITION BY book, currency ORDER BY position_date)
    )::DECIMAL(38, 2) AS daily_pnl
FROM position_pnl AS p
LEFT JOIN book_dimension USING (book)
GROUP BY book, desk_name, currency, position_date
