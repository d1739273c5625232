SELECT
    trade_id, version AS current_version, book, trader, instrument, side, quantity,
    if(side = 'SELL', -quantity, quantity) AS signed_quantity,
    price, currency, trade_date, booked_at_utc,
    (-signed_quantity::DECIMAL(38, 0) * price)::DECIMAL(38, 6) AS cash_flow
FROM (
    SELECT DISTINCT ON (trade_id) * FROM trade_versions ORDER BY trade_id, version DESC NULLS LAST
)
WHERE status <> 'CANCEL'
