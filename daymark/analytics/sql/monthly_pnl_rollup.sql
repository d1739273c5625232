SELECT *, pnl_to_date - coalesce(lag(pnl_to_date) OVER (
    PARTITION BY level, currency, desk_name, book, trader ORDER BY month
), 0) AS month_pnl
FROM (
    SELECT
        CASE grouping(desk_name, book, trader)
            WHEN 0 THEN 'trader' WHEN 1 THEN 'book' WHEN 3 THEN 'desk' ELSE 'currency' END AS level,
        date_trunc('month', position_date)::DATE AS month,
        currency, desk_name, book, trader,
        coalesce(sum(pnl), 0) AS pnl_to_date
    FROM position_pnl
    LEFT JOIN books USING (book)
    WHERE position_date IN (SELECT max(day) FROM trading_days GROUP BY date_trunc('month', day))
    GROUP BY month, currency, ROLLUP (desk_name, book, trader)
)
