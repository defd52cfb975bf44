"""CLI entry point. Run with ``python -m postlake`` or pass this file to spark-submit."""

from postlake.cli import main

if __name__ == "__main__":
    main()
