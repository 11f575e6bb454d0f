"""Jobs that maintain the aggregated, classified, current and historical tables."""
