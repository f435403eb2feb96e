"""CLI entry point. Run ``python -m tillstar`` or pass this file to ``spark-submit``."""

from tillstar.cli import main

if __name__ == "__main__":
    main()
