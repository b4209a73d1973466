"""Data profiles of the raw sources, to review before adding or changing a cleaning rule."""
