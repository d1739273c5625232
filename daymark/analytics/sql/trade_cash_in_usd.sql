-- DuckDB divides decimals as doubles, so the quotient is rounded in whole numbers instead.
WITH rated AS (
    SELECT
        t.trade_id, t.currency, t.trade_date, t.cash_flow, r.rate_date,
        if(t.currency = 'USD', 1, r.fx_rate)::DECIMAL(38, 10) AS usd_fx_rate
    FROM trades_current AS t
    ASOF LEFT JOIN rate_history AS r ON t.currency = r.currency AND t.trade_date >= r.rate_date
)
SELECT
    * EXCLUDE (cash, rate),
    (
        sign(cash) * sign(rate) * ((abs(cash) * 2000000 + abs(rate)) // nullif(abs(rate) * 2, 0))
    )::DECIMAL(38, 0) * 0.01 AS cash_flow_usd
FROM (
    SELECT *, (cash_flow * 1000000)::HUGEINT AS cash, (usd_fx_rate * 10000000000)::HUGEINT AS rate
    FROM rated
)
