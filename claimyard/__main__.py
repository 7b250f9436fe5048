"""CLI entry point for ``python -m claimyard`` and ``spark-submit``."""

from claimyard.cli import main

if __name__ == "__main__":
    main()
