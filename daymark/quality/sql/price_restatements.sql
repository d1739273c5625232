WITH stored AS (FROM prior_prices_daily)
FROM ${restated_days}
