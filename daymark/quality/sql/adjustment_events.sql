SELECT
    ticker,
    trade_date,
    lag(trade_date) OVER day_by_day AS previous_date,
    close_price,
    lag(close_price) OVER day_by_day AS previous_close,
    (adjusted / close_price) / lag(adjusted / close_price) OVER day_by_day AS split_ratio
FROM (
    SELECT
        ticker,
        trade_date,
        max(value) FILTER (variable = 'post-market_close') AS close_price,
        max(value) FILTER (variable = 'post-market_close_adjusted') AS adjusted
    FROM staged_prices
    GROUP BY ALL
)
WHERE ticker IS NOT NULL AND close_price > 0 AND adjusted > 0
WINDOW day_by_day AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY 10 * adjusted * previous_close NOT BETWEEN
    6 * close_price * lag(adjusted) OVER day_by_day
    AND 14 * close_price * lag(adjusted) OVER day_by_day
