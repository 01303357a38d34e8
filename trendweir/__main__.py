"""Entry point for `python -m trendweir` and `spark-submit`."""

from trendweir.cli import main

if __name__ == "__main__":
    main()
