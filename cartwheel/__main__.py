"""CLI entry point for `python -m cartwheel` and `spark-submit cartwheel/__main__.py`."""

from cartwheel.cli import main

raise SystemExit(main())
