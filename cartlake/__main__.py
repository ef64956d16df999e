"""Entry point for ``python -m cartlake`` and for ``spark-submit``."""

from cartlake.cli import main

if __name__ == "__main__":
    main()
