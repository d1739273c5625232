WITH counted AS (
    SELECT 'staged_prices' AS model,
        count(*) - count(COLUMNS(['ticker', 'variable', 'trade_date'])) FROM staged_prices
    UNION ALL BY NAME
    SELECT 'staged_fx_rates' AS model, count(*) - count(COLUMNS(['fx_rate'])) FROM staged_fx_rates
    UNION ALL BY NAME
    SELECT 'trade_versions' AS model, count(*) - count(COLUMNS([
        'trade_id', 'version', 'status', 'book', 'trader', 'instrument', 'quantity', 'price',
        'currency', 'trade_date', 'booked_at_utc'
    ])) FROM trade_versions
    UNION ALL BY NAME
    SELECT 'trades_current' AS model,
        count(*) - count(COLUMNS(['trade_id', 'book', 'trader', 'instrument'])) FROM trades_current
    UNION ALL BY NAME
    SELECT 'daily_positions' AS model,
        count(*) - count(COLUMNS(['shares_held'])) FROM daily_positions
    UNION ALL BY NAME
    SELECT 'position_pnl' AS model, count(*) - count(COLUMNS([
        'book', 'trader', 'instrument', 'position_date', 'close_price_usd', 'usd_fx_rate'
    ])) FROM position_pnl
    UNION ALL BY NAME
    SELECT 'trading_calendar' AS model,
        count(*) - count(COLUMNS(['date_day'])) FROM trading_calendar
    UNION ALL BY NAME
    SELECT 'security_dimension' AS model,
        count(*) - count(COLUMNS(['ticker'])) FROM security_dimension
    UNION ALL BY NAME
    SELECT 'book_dimension' AS model,
        count(*) - count(COLUMNS(['book', 'base_currency'])) FROM book_dimension
    UNION ALL BY NAME
    SELECT 'stock_history' AS model, count(*) - count(COLUMNS([
        'ticker', 'trade_date', 'close_price_eur', 'close_price_gbp'
    ])) FROM stock_history
    UNION ALL BY NAME
    SELECT 'finance_book_pnl' AS model,
        count(*) - count(COLUMNS(['market_value', 'pnl'])) FROM finance_book_pnl
    UNION ALL BY NAME
    SELECT 'risk_exposure' AS model, count(*) - count(COLUMNS(['share_of_book'])) FROM risk_exposure
    UNION ALL BY NAME
    SELECT 'treasury_cash' AS model, count(*) - count(COLUMNS(['cash_balance'])) FROM treasury_cash
    UNION ALL BY NAME
    SELECT 'market_data_monitor' AS model,
        count(*) - count(COLUMNS(['trade_date'])) FROM market_data_monitor
)
SELECT model, column_name, 'error' AS severity, failures
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE model) INTO NAME column_name VALUE failures)
