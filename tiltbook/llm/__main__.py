"""Entry point for the corpus CLI. Also works with ``spark-submit``."""

from tiltbook.llm.cli import main

if __name__ == "__main__":
    main()
