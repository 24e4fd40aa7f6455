"""Entry point for ``python -m kitroom`` and for ``spark-submit``."""

from kitroom.cli import main

if __name__ == "__main__":
    main()
