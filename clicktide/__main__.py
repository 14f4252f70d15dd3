"""Entry point for ``python -m clicktide`` and for ``spark-submit``."""

from clicktide.cli import main

if __name__ == "__main__":
    main()
