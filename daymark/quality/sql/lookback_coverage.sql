SELECT
    difference,
    lookback_days,
    count(*) FILTER (age_days <= lookback_days) AS ticker_days_reached,
    avg((age_days <= lookback_days)::INT) AS share_reached
FROM (SELECT DISTINCT difference, age_days AS lookback_days FROM price_restatements)
JOIN price_restatements USING (difference)
GROUP BY ALL
