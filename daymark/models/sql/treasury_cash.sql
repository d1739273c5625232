SELECT
    currency,
    position_date,
    sum(p.cash_flow)::DECIMAL(38, 2) AS cash_flow,
    (sum(sum(p.cash_flow)) OVER (PARTITION BY currency ORDER BY position_date))::DECIMAL(38, 2)
        AS cash_balance
FROM position_pnl AS p
GROUP BY currency, position_date
