SELECT
    trade_id, version, status,
    lag(status) OVER (PARTITION BY trade_id ORDER BY version NULLS LAST) AS previous_status
FROM trade_versions
QUALIFY previous_status = 'CANCEL' OR NOT list_contains(
    CASE WHEN version = 1 THEN ['NEW'] WHEN version > 1 THEN ['AMEND', 'CANCEL'] END, status
)
