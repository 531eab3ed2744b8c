"""Entry point for ``python -m tagreel`` and ``spark-submit``."""

from tagreel.cli import main

if __name__ == "__main__":
    main()
