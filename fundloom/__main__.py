"""CLI entry point for `python -m fundloom` and `spark-submit fundloom/__main__.py`."""

from fundloom.cli import main

raise SystemExit(main())
