SELECT
    book, trader, instrument, currency,
    min(position_date) AS first_day,
    max(position_date) AS last_day,
    count(*) AS trading_days,
    min(shares_held) AS lowest_holding,
    bool_or(is_last) AS is_open
FROM (
    SELECT
        *,
        count(*) FILTER (shares_held >= 0) OVER days AS spell,
        lead(position_date) OVER days IS NULL AS is_last
    FROM daily_positions
    WINDOW days AS (PARTITION BY book, trader, instrument, currency ORDER BY position_date)
)
WHERE shares_held < 0
GROUP BY book, trader, instrument, currency, spell
