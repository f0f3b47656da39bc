"""Entry point for ``python -m kerbwatch`` and for ``spark-submit``."""

from kerbwatch.cli import main

if __name__ == "__main__":
    main()
