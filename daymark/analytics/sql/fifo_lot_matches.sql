WITH lots AS (
    SELECT *, sum(quantity) OVER (
        PARTITION BY book, trader, instrument, currency, signed_quantity > 0
        ORDER BY trade_date, booked_at_utc NULLS LAST, trade_id
    ) AS last_share, last_share - quantity AS shares_before
    FROM trades_current
    WHERE COLUMNS(['book', 'trader', 'instrument', 'currency', 'trade_date']) IS NOT NULL
        AND trade_id IS NOT NULL AND quantity > 0 AND price > 0
)
SELECT
    book, trader, instrument, currency,
    b.trade_id AS buy_trade_id,
    s.trade_id AS sell_trade_id,
    (
        least(b.last_share, s.last_share) - greatest(b.shares_before, s.shares_before)
    )::DECIMAL(18, 0) AS matched_quantity,
    (matched_quantity * (s.price::DECIMAL(38, 6) - b.price))::DECIMAL(38, 6) AS realized_pnl,
    (s.trade_date - b.trade_date)::INT AS holding_days
FROM (FROM lots WHERE signed_quantity > 0) AS b
JOIN (FROM lots WHERE signed_quantity < 0) AS s USING (book, trader, instrument, currency)
WHERE b.shares_before < s.last_share AND s.shares_before < b.last_share
