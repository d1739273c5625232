SELECT ticker, trade_date, close_price FROM prices_daily WHERE close_price IS NOT NULL
