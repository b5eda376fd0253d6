"""Run a job with ``python -m casebridge`` or ``spark-submit``."""

from casebridge.cli import main

if __name__ == "__main__":
    main()
