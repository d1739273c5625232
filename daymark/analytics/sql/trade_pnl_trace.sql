SELECT
    v._source_file, v._source_row_number, v._load_run_id,
    t.trade_id, t.current_version, t.book, t.trader, t.instrument, t.currency, t.trade_date,
    t.signed_quantity, t.cash_flow,
    (
        coalesce(t.signed_quantity, 0) * (p.close_price_usd * p.usd_fx_rate)::DECIMAL(38, 12)
        + coalesce(t.cash_flow, 0)::DECIMAL(38, 12)
    )::DECIMAL(38, 6) AS pnl_contribution
FROM trades_current AS t
JOIN trade_versions AS v
    ON v.trade_id IS NOT DISTINCT FROM t.trade_id
    AND v.version IS NOT DISTINCT FROM t.current_version
JOIN position_pnl AS p
    ON (p.book, p.trader, p.instrument, p.currency) = (t.book, t.trader, t.instrument, t.currency)
WHERE p.position_date = (SELECT max(date_day) FROM trading_calendar)
    AND t.trade_date IN (SELECT date_day FROM trading_calendar WHERE is_trading_day)
