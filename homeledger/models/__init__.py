"""Statistical models fitted on warehouse data: price indices, valuation, imputation and forecasting."""
