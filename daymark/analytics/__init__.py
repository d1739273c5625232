"""Analytics built on the models: cost basis, PnL attribution, risk and market behaviour."""
