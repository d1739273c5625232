-- Lists every route without a loop and picks the best, which only a small feed allows.
WITH RECURSIVE quotes AS (
    SELECT date AS rate_date, base_currency_id AS origin, quote_currency_id AS target,
        max(value) AS step
    FROM fx_feed
    WHERE date IS NOT NULL AND base_currency_id <> quote_currency_id
        AND isfinite(value) AND value > 0
    GROUP BY ALL
),
steps AS (
    FROM quotes
    UNION ALL
    FROM (SELECT rate_date, q.target AS origin, q.origin AS target, 1 / step FROM quotes AS q)
    ANTI JOIN quotes USING (rate_date, origin, target)
),
routes AS (
    SELECT DISTINCT rate_date, ['USD'] AS route, 1::DOUBLE AS usd_rate FROM steps
    UNION ALL
    SELECT r.rate_date, list_append(route, target), usd_rate * step
    FROM routes AS r
    JOIN steps AS s ON s.rate_date = r.rate_date AND origin = route[-1]
    WHERE NOT list_contains(route, target)
)
SELECT rate_date, route[-1] AS currency, (len(route) - 1)::INT AS hops, route, usd_rate
FROM routes
WHERE hops > 0
QUALIFY row_number() OVER (PARTITION BY rate_date, currency ORDER BY hops, route) = 1
