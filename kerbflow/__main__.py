"""CLI entry point for ``python -m kerbflow`` and ``spark-submit kerbflow/__main__.py``."""

from kerbflow.cli import main

if __name__ == "__main__":
    main()
