"""Entry point for ``python -m rentscope`` and ``spark-submit``."""

from rentscope.cli import main

if __name__ == "__main__":
    main()
