SELECT
    book, trader, instrument, currency, position_date,
    earlier.close_price_usd AS close_before,
    latest.close_price_usd AS close_after,
    earlier.pnl AS pnl_before,
    latest.pnl AS pnl_after,
    latest.pnl - earlier.pnl AS pnl_change
FROM (WITH price_feed AS (FROM price_feed_prior) FROM ${position_pnl}) AS earlier
JOIN position_pnl AS latest USING (book, trader, instrument, currency, position_date)
WHERE earlier.pnl IS DISTINCT FROM latest.pnl
