SELECT DISTINCT trade_date AS day FROM closes
