"""Entry point of ``python -m kelvinlake.llm``."""

from kelvinlake.llm.cli import main

if __name__ == "__main__":
    main()
