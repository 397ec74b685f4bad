"""Statistical models. Flights are pre-aggregated into weighted cells, so no solver iterates over individual flights."""
