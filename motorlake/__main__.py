"""Entry point for ``python -m motorlake`` and ``spark-submit``."""

from motorlake.cli import main

if __name__ == "__main__":
    main()
