SELECT
    p.instrument,
    position_date,
    count(DISTINCT book) AS book_count,
    sum(shares_held) AS net_shares,
    sum(abs(shares_held)) AS gross_shares,
    sum(shares_held * close_price_usd) AS net_value_usd,
    sum(abs(shares_held)) / max(volume) FILTER (volume > 0) AS volume_multiple
FROM daily_positions AS p
JOIN prices_filled AS f ON f.instrument = p.instrument AND calendar_date = position_date
LEFT JOIN prices_daily ON ticker = p.instrument AND trade_date = position_date
WHERE shares_held <> 0
GROUP BY ALL
