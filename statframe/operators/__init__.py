"""The analyses: statistics, tests, row operations, quality rules, metrics and models."""
