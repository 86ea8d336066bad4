"""CLI entry point for `python -m spanwatch`."""

from spanwatch.cli import main

main()
