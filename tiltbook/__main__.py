"""Entry point for running jobs with ``python -m tiltbook`` or ``spark-submit``."""

from tiltbook.cli import main

if __name__ == "__main__":
    main()
