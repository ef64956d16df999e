"""Entry point for ``python -m cartlake.llm`` and ``spark-submit``."""

from cartlake.llm.cli import main

if __name__ == "__main__":
    main()
