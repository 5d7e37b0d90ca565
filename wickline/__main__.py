"""Entry point for `python -m wickline` and for `spark-submit`."""

from wickline.cli import main

main()
