SELECT trade_id, book, currency, base_currency
FROM trades_current
JOIN books USING (book)
WHERE currency <> base_currency
