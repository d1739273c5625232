SELECT * FROM usd_quotes WHERE quote_currency IN ('EUR', 'GBP')
