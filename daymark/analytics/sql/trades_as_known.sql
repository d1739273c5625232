WITH known AS (FROM raw_trades WHERE _loaded_at <= TIMESTAMPTZ '2025-04-01 07:00:00Z')
SELECT
    earlier.*,
    CASE WHEN latest.is_there IS NULL THEN 'removed'
        WHEN latest.current_version IS DISTINCT FROM earlier.current_version THEN 'amended'
        ELSE 'unchanged' END AS later_change
FROM (WITH raw_trades AS (FROM known) FROM ${trades_current}) AS earlier
LEFT JOIN (SELECT *, true AS is_there FROM trades_current) AS latest
    ON latest.trade_id IS NOT DISTINCT FROM earlier.trade_id
