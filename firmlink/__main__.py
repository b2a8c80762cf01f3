"""CLI entry point for ``python -m firmlink`` and ``spark-submit``."""

from firmlink.cli import main

if __name__ == "__main__":
    main()
