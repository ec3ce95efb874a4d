"""Models trained on order history: clustering, churn, customer value and forecasting."""
