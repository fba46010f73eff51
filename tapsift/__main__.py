"""CLI entry point for ``python -m tapsift`` and ``spark-submit``."""

from tapsift.cli import main

if __name__ == "__main__":
    main()
