"""Generic time-series operators that avoid skew by distributing long or dense series across tasks."""
