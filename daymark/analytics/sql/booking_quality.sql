WITH later AS (FROM trade_versions WHERE version > 1)
SELECT
    book,
    date_trunc('month', trade_date)::DATE AS month,
    count(*) AS trades,
    count(*) FILTER (booked_at_utc::DATE > trade_date) AS back_dated,
    max(booked_at_utc::DATE - trade_date)::INT AS max_delay_days,
    count(*) FILTER (trade_id IN (SELECT trade_id FROM later WHERE status = 'AMEND')) AS amended,
    count(*) FILTER (trade_id IN (SELECT trade_id FROM later WHERE status = 'CANCEL')) AS cancelled
FROM trade_versions
WHERE version = 1 AND trade_id IS NOT NULL AND trade_date IS NOT NULL
GROUP BY book, month
