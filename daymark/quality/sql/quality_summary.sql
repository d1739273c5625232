WITH results(check_name, model, severity, found) AS (
    SELECT 'null_checks', model, severity, failures FROM null_checks
    UNION ALL SELECT 'unique_key_checks', model, severity, failures FROM unique_key_checks
    UNION ALL SELECT 'accepted_value_checks', model, severity, failures FROM accepted_value_checks
    UNION ALL SELECT 'rule_checks', model, severity, failures FROM rule_checks
    UNION ALL SELECT 'replay_conflicts', 'trade_versions', 'error', count(*) FROM replay_conflicts
    UNION ALL SELECT 'version_sequence_breaks', 'trade_versions', 'error', count(*)
    FROM version_sequence_breaks
    UNION ALL SELECT 'orphan_trades', 'trades_current', 'error', count(*) FROM orphan_trades
    UNION ALL SELECT 'trades_off_calendar', 'trades_current', 'error', count(*)
    FROM trades_off_calendar
    UNION ALL SELECT 'currency_mismatches', 'trades_current', 'error', count(*)
    FROM currency_mismatches
    UNION ALL SELECT 'treasury_reconciliation', 'treasury_cash', 'error', count(*)
    FROM treasury_reconciliation WHERE is_break
    UNION ALL SELECT 'finance_reconciliation', 'finance_book_pnl', 'error', count(*)
    FROM finance_reconciliation WHERE is_break
    UNION ALL SELECT 'risk_share_totals', 'risk_exposure', 'error', count(*)
    FROM risk_share_totals WHERE is_break
    UNION ALL SELECT 'trades_beyond_market', 'trades_current', 'warn', count(*)
    FROM trades_beyond_market
    UNION ALL SELECT 'price_jumps', 'prices_filled', 'warn', count(*) FROM price_jumps
    UNION ALL SELECT 'restatements_outside_lookback', 'prices_daily', 'warn', count(*)
    FROM restatements_outside_lookback
)
SELECT
    check_name, model, severity,
    sum(found)::BIGINT AS failures,
    if(sum(found) = 0, 'pass', severity) AS status
FROM results
GROUP BY check_name, model, severity
