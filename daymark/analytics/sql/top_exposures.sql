SELECT
    book, currency, position_date,
    (row_number() OVER (
        PARTITION BY book, currency, position_date
        ORDER BY abs(market_value) DESC, trader, instrument
    ))::INT AS exposure_rank,
    trader, instrument, shares_held, market_value, share_of_book
FROM risk_exposure
WHERE market_value IS NOT NULL
QUALIFY exposure_rank <= 5
