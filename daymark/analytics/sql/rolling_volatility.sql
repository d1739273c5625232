SELECT *, CASE WHEN row_number() OVER recent > 20
    THEN stddev_samp(daily_return) OVER recent END AS volatility_20
FROM (
    SELECT *, close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1
        AS daily_return
    FROM closes
    WHERE ticker IS NOT NULL AND close_price > 0
)
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
