"""Reports produced continuously as snapshots land."""
