SELECT quote_currency AS currency, rate_date, max(fx_rate) AS fx_rate
FROM staged_fx_rates
WHERE fx_rate IS NOT NULL
GROUP BY ALL
