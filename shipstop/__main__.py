"""Entry point for ``python -m shipstop`` and for ``spark-submit``."""

from shipstop.cli import main

if __name__ == "__main__":
    main()
