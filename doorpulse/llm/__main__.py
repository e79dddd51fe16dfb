"""Command-line entry point for the corpus jobs: ``python -m doorpulse.llm --help``."""

from doorpulse import cli, llm

if __name__ == "__main__":
    cli.main(packages=[llm])
