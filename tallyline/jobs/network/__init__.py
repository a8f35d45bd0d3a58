"""Graph analytics on the city grid: pickup hotspots, PageRank and shortest travel times."""
