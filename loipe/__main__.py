"""Entry point for `python -m loipe` and spark-submit."""

from loipe.cli import main

if __name__ == "__main__":
    main()
