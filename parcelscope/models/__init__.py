"""Model fitting. Every pass over the data is a Spark job; only parameters reach the driver."""
