SELECT * EXCLUDE is_new
FROM (
    SELECT *, false AS is_new FROM prior_prices_daily
    UNION ALL
    SELECT *, true FROM prices_daily
    WHERE trade_date + 30 >= ALL (SELECT DISTINCT trade_date FROM prior_prices_daily)
)
QUALIFY is_new = max(is_new) OVER (PARTITION BY ticker, trade_date)
