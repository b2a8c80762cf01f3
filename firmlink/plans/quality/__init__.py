"""Data quality reports on rows rejected by validation and data lost in deduplication."""
