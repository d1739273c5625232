SELECT
    currency,
    sum(cash_flow) AS cash_from_trades,
    max(balance) AS cash_balance,
    abs(coalesce(sum(cash_flow), 0) - coalesce(max(balance), 0)::DECIMAL(38, 6)) > 0.01 AS is_break
FROM (
    SELECT currency, cash_flow
    FROM trades_current
    WHERE trade_date <= (SELECT max(day) FROM trading_days)
    UNION ALL BY NAME
    SELECT currency, cash_balance AS balance
    FROM treasury_cash
    WHERE position_date = (SELECT max(day) FROM trading_days)
)
GROUP BY currency
