"""Entry point for ``python -m rowtrail`` and for ``spark-submit``."""

from rowtrail.cli import main

if __name__ == "__main__":
    main()
