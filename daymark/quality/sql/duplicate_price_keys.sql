SELECT
    ticker, trade_date, variable,
    count(*) AS row_count,
    count(DISTINCT value) AS distinct_values,
    min(value) AS min_value,
    max(value) AS max_value
FROM staged_prices
GROUP BY ALL
HAVING count(*) > 1
