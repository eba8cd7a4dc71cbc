"""CLI entry point for ``python -m minutebook`` and ``spark-submit``."""

from minutebook.cli import main

if __name__ == "__main__":
    main()
