WITH moves AS (
    SELECT
        instrument,
        calendar_date,
        lag(close_price_usd) OVER days AS earlier,
        if(close_price_usd > 0 AND earlier > 0, close_price_usd / earlier - 1, 0) AS move
    FROM prices_filled
    WINDOW days AS (PARTITION BY instrument ORDER BY calendar_date)
    QUALIFY row_number() OVER days > 1
),
by_book AS (
    SELECT book, currency, count(loss) AS scenarios, list(loss ORDER BY loss) AS losses
    FROM (
        SELECT book, currency, calendar_date, -sum(market_value * move) AS loss
        FROM position_pnl
        LEFT JOIN moves USING (instrument)
        WHERE position_date = (SELECT max(day) FROM trading_days)
            AND shares_held <> 0 AND market_value IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    book, currency, scenarios,
    losses[(95 * scenarios + 99) // 100] AS var_95,
    list_avg(losses[(95 * scenarios + 99) // 100:]) AS shortfall_95
FROM by_book
