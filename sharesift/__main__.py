"""CLI entry point for ``python -m sharesift`` and ``spark-submit sharesift/__main__.py``."""

from sharesift.cli import main

if __name__ == "__main__":
    main()
