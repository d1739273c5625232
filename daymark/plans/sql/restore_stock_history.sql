SELECT state, trade_date, count(*) AS row_count, sum(close_price_usd) AS close_total
FROM (
    SELECT unnest(['before', 'restored']) AS state, * FROM prior_stock_history
    UNION ALL
    SELECT 'merged', * FROM stock_history_incremental
)
GROUP BY ALL
