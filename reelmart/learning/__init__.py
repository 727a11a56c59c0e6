"""Models trained on Spark to impute missing catalogue values and make next-day forecasts."""
