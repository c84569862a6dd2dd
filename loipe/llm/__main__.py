"""Entry point for `python -m loipe.llm` and spark-submit."""

from loipe.llm.cli import main

if __name__ == "__main__":
    main()
