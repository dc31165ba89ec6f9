"""Models trained on historical data. Spark processes the player data; only fitted values reach the driver."""
