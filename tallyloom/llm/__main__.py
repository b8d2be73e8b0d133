"""Entry point for ``python -m tallyloom.llm`` and spark-submit."""

from tallyloom.llm.commands import main

if __name__ == "__main__":
    raise SystemExit(main())
