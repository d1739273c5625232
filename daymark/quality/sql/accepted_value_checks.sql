WITH others(model, column_name, severity, found) AS (
    SELECT 'trade_versions', 'status', 'error', list(status)
    FROM trade_versions WHERE status NOT IN ('NEW', 'AMEND', 'CANCEL')
    UNION ALL
    SELECT 'trade_versions', 'side', 'error', list(side)
    FROM trade_versions WHERE side NOT IN ('BUY', 'SELL')
    UNION ALL
    SELECT 'daily_positions', 'action', 'error', list(action)
    FROM daily_positions WHERE action NOT IN ('BUY', 'SELL', 'HOLD', 'MIXED')
    UNION ALL
    SELECT 'book_dimension', 'base_currency', 'error', list(base_currency)
    FROM book_dimension WHERE base_currency NOT IN ('USD', 'EUR', 'GBP')
    UNION ALL
    SELECT 'staged_prices', 'variable', 'warn', list(variable)
    FROM staged_prices WHERE NOT regexp_full_match(
        variable,
        '(pre-market_open|all-day_high|all-day_low|post-market_close)(_adjusted)?|nasdaq_volume'
    )
)
SELECT
    model, column_name, severity,
    coalesce(len(list_distinct(found)), 0) AS failures,
    coalesce(len(found), 0) AS failing_rows,
    coalesce(list_sort(list_distinct(found)), []) AS bad_values
FROM others
