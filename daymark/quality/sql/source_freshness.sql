WITH newest(source, newest_at, warn_hours, error_hours) AS (
    SELECT 'price_feed', timezone('UTC', max(date)::TIMESTAMP), 100 * 24, 150 * 24 FROM price_feed
    UNION ALL
    SELECT 'fx_feed', timezone('UTC', max(date)::TIMESTAMP), 100 * 24, 150 * 24 FROM fx_feed
    UNION ALL
    SELECT 'load_runs', max(finished_at), 26, 74 FROM load_runs WHERE status = 'SUCCEEDED'
)
SELECT
    source, checked_at, newest_at,
    (epoch_us(checked_at) - epoch_us(newest_at)) / 3.6e9 AS age_hours,
    CASE WHEN newest_at IS NULL OR age_hours > error_hours THEN 'error'
        WHEN age_hours > warn_hours THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT *, unnest(
        ['2025-07-09 07:00:00Z', '2025-07-11 07:00:00Z', '2025-11-01 07:00:00Z']::TIMESTAMPTZ[]
    ) AS checked_at
    FROM newest
)
