SELECT *, if(previous_close = 0, 0, close_price_usd / previous_close) - 1 AS relative_move
FROM (
    SELECT today.instrument, today.calendar_date, today.close_price_usd,
        earlier.close_price_usd AS previous_close
    FROM prices_filled AS today
    ASOF JOIN prices_filled AS earlier
        ON today.instrument = earlier.instrument AND today.calendar_date > earlier.calendar_date
)
WHERE previous_close = 0 OR 10 * sign(previous_close) * close_price_usd
    NOT BETWEEN 6 * abs(previous_close) AND 14 * abs(previous_close)
