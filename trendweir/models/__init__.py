"""Models trained on the collected data, each evaluated on held-out rows."""
