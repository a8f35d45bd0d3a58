"""Data quality checks for the ride and fare feeds: completeness, consistency and event ordering."""
