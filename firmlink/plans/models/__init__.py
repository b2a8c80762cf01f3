"""Models that transform the raw tables into staging tables, dimensions and the presence fact table."""
