"""CLI entry point for the corpus jobs: ``python -m slotcast.llm JOB DATA_DIR [options]``."""

from slotcast.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
