-- The rates table after loading the seed: its rows unchanged.
SELECT currency, CAST(rate_to_usd AS DECIMAL(12,6)) AS rate_to_usd FROM fx_rates
