"""Learning from the warehouse with Spark ML: classification, regression, clustering, scoring and forecasting."""
