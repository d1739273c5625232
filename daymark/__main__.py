"""Command-line entry point for `python -m daymark`."""

from daymark.cli import main

raise SystemExit(main())
