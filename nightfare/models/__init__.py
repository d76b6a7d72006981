"""Machine learning jobs: clustering, peer groups, forecasting and price response."""
