"""Column-level helpers: exact decimal ratios, calendars and text keys."""
