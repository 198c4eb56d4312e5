"""Entry point for running the package with ``python -m`` or ``spark-submit``."""

from trialweave.cli import main

if __name__ == "__main__":
    main()
