"""Statistical models of prices and sales. Data is aggregated in Spark; only coefficients are collected."""
