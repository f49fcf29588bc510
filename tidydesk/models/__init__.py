"""Statistical models: adjusted comparisons, missing value imputation, forecasting and complaint topic modelling."""
