"""Jobs for versioned wide-column tables: scans, change feeds, loads and order aggregations."""
