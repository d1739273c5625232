SELECT
    currency,
    position_date,
    sum(of_book) AS cumulative_cash,
    max(balance) AS cash_balance,
    abs(coalesce(sum(of_book), 0) - coalesce(max(balance), 0)) > 0.02 AS is_break
FROM (
    SELECT currency, position_date, cumulative_cash AS of_book FROM finance_book_pnl
    UNION ALL BY NAME
    SELECT currency, position_date, cash_balance AS balance FROM treasury_cash
)
GROUP BY currency, position_date
