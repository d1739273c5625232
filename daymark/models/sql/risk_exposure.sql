-- DuckDB divides decimals as doubles, so the share is rounded in whole millionths instead.
WITH held AS (
    SELECT
        *,
        (market_value * 1000000)::HUGEINT AS part,
        sum(part) OVER (PARTITION BY book, position_date) AS total
    FROM position_pnl
    WHERE shares_held <> 0
)
SELECT
    book, trader, instrument, asset_class, currency, position_date, shares_held,
    market_value::DECIMAL(38, 2) AS market_value,
    (CASE WHEN part IS NULL THEN NULL WHEN total = 0 THEN 0
        ELSE sign(part) * sign(total) * ((abs(part) * 20000 + abs(total)) // (abs(total) * 2))
    END)::DECIMAL(38, 0) * 0.0001 AS share_of_book,
    price_age_days
FROM held
LEFT JOIN security_dimension ON ticker = instrument
