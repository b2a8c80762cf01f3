"""Output sinks: Parquet tables, a relational database, and scratch space."""
