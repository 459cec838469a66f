"""Entry point for ``python -m ledgerlight`` and for ``spark-submit``."""

from ledgerlight.cli import main

if __name__ == "__main__":
    main()
