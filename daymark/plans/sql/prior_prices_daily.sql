WITH price_feed AS (FROM price_feed_prior)
FROM ${prices_daily}
