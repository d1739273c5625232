SELECT
    difference,
    ['0-5 days', '6-10 days', '11-30 days', 'over 30 days'][
        1 + (age_days > 5)::INT + (age_days > 10)::INT + (age_days > 30)::INT
    ] AS age_bucket,
    count(*) AS ticker_days,
    count(DISTINCT age_days) AS trade_dates,
    max(age_days) AS oldest_age_days
FROM price_restatements
GROUP BY ALL
