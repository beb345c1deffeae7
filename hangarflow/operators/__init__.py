"""DataFrame operators: attribution, aggregation, reports and forecasting."""
