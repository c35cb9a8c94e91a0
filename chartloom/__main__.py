"""Entry point for ``python -m chartloom`` and for ``spark-submit``."""

from chartloom.cli import main

if __name__ == "__main__":
    main()
