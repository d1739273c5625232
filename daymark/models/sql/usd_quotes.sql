SELECT
    base_currency_id AS base_currency,
    quote_currency_id AS quote_currency,
    quote_currency_name,
    date AS rate_date,
    try_cast(value::VARCHAR AS DECIMAL(38, 10)) AS fx_rate,
    json_extract_string(try_cast(provenance AS JSON), '$.source') AS rate_source,
    json_extract_string(try_cast(provenance AS JSON), '$.rate_type') AS rate_type
FROM fx_feed
WHERE base_currency_id = 'USD' AND date >= DATE '2025-01-01' - 10
