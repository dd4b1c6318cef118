"""Composed jobs: bronze, silver and gold builds, loads, merges, exports and checks."""
