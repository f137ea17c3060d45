"""Quality heuristics that distinguish prose from repetitive or random text."""
