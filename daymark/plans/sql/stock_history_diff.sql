SELECT 'incremental' AS only_in, * FROM (FROM stock_history_incremental EXCEPT FROM stock_history)
UNION ALL
SELECT 'full', * FROM (FROM stock_history EXCEPT FROM stock_history_incremental)
