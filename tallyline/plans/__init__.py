"""Composed plans: path-to-path batch jobs, table queries and incremental merges."""
