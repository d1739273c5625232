SELECT
    ticker,
    min(day) AS gap_start,
    max(day) AS gap_end,
    count(*)::INT AS missing_days,
    last_price_date,
    max(day) = (SELECT max(day) FROM trading_days) AS is_open
FROM (
    SELECT ticker, day, max(trade_date) AS last_price_date
    FROM closes
    JOIN trading_days ON trade_date <= day
    WHERE ticker IS NOT NULL
    GROUP BY ticker, day
)
WHERE last_price_date < day
GROUP BY ticker, last_price_date
