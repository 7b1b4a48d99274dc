"""CLI entry point for ``python -m quayside``."""

from quayside.cli import main

if __name__ == "__main__":
    main()
