SELECT
    book, trader, instrument, currency, trade_date,
    sum(signed_quantity) AS traded_quantity,
    sum(cash_flow) AS cash_flow
FROM trades_current
WHERE book IS NOT NULL AND trader IS NOT NULL AND instrument IS NOT NULL
    AND currency IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL
