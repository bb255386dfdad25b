"""CLI entry point for ``python -m placekit`` and ``spark-submit``."""

from placekit.cli import main

if __name__ == "__main__":
    main()
