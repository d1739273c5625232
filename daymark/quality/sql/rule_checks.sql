SELECT 'trade_versions' AS model, 'version_positive' AS rule, 'error' AS severity,
    count(*) AS failures
FROM trade_versions WHERE version < 1
UNION ALL
SELECT 'trade_versions', 'quantity_positive', 'error', count(*)
FROM trade_versions WHERE quantity <= 0
UNION ALL
SELECT 'trade_versions', 'price_positive', 'error', count(*) FROM trade_versions WHERE price <= 0
UNION ALL
SELECT 'daily_positions', 'no_short', 'error', count(*) FROM daily_positions WHERE shares_held < 0
UNION ALL
SELECT 'trading_calendar', 'no_weekend_trading', 'error', count(*)
FROM trading_calendar WHERE is_trading_day AND is_weekend
UNION ALL
SELECT 'trading_calendar', 'enough_tickers', 'warn', count(*)
FROM trading_calendar WHERE tickers_priced BETWEEN 1 AND 999
UNION ALL
SELECT 'position_pnl', 'price_fresh', 'warn', count(*) FROM position_pnl WHERE price_age_days > 5
UNION ALL
SELECT 'risk_exposure', 'share_in_range', 'error', count(*)
FROM risk_exposure WHERE share_of_book < 0 OR share_of_book > 1
UNION ALL
SELECT 'market_data_monitor', 'closes_complete', 'warn', count(*)
FROM market_data_monitor WHERE is_latest_day AND tickers_missing_close * 100 > tickers_received
UNION ALL
SELECT 'market_data_monitor', 'feed_working', 'error', count(*)
FROM market_data_monitor WHERE is_latest_day AND tickers_missing_close * 5 > tickers_received
