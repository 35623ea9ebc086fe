"""Entry point for `python -m quayside.llm` and spark-submit."""

from quayside.llm.cli import main

if __name__ == "__main__":
    main()
