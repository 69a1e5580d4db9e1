"""CLI entry point for ``python -m kelvinlake`` and ``spark-submit``."""

from kelvinlake.cli import main

if __name__ == "__main__":
    main()
