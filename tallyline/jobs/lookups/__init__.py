"""Jobs that enrich and validate a large table using small side inputs."""
