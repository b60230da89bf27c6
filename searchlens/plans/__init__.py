"""The search report and the queries built on it."""
