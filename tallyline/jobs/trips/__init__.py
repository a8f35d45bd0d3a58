"""Reports on completed trips: city traffic, driver activity and taxi utilization."""
