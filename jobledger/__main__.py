"""Entry point for `python -m jobledger` and for spark-submit."""

from jobledger.cli import main

if __name__ == "__main__":
    main()
