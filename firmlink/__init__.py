"""Link companies' web pages to a business register with PySpark."""

__version__ = "0.1.0"
