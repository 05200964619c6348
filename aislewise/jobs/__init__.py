"""Multi-step batch jobs that maintain intermediate tables or write their results."""
