WITH known AS (FROM raw_trades WHERE _loaded_at <= TIMESTAMPTZ '2025-04-01 07:00:00Z')
SELECT
    book,
    coalesce(earlier.desk_name, latest.desk_name) AS desk_name,
    currency,
    position_date,
    earlier.pnl AS pnl_then,
    latest.pnl AS pnl_now,
    coalesce(latest.pnl, 0) - coalesce(earlier.pnl, 0) AS revision
FROM (WITH raw_trades AS (FROM known) FROM ${finance_book_pnl}) AS earlier
FULL JOIN finance_book_pnl AS latest USING (book, currency, position_date)
WHERE position_date < DATE '2025-04-01' AND earlier.pnl IS DISTINCT FROM latest.pnl
