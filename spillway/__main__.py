"""CLI entry point for `python -m spillway` and `spark-submit`."""

from spillway.cli import main

if __name__ == "__main__":
    main()
