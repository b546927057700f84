"""Entry point for `python -m lakestage` and `spark-submit`."""

from lakestage.cli import main

if __name__ == "__main__":
    main()
