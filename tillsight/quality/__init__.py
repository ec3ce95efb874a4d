"""Data quality checks on delivered data: profiling, consistency between customers and orders, and scoring."""
