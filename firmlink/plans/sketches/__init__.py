"""Single-pass, fixed-memory estimates over the raw tables."""
