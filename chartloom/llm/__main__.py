"""Entry point for ``python -m chartloom.llm``, the CLI for the corpus jobs."""

from chartloom.cli import main
from chartloom.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
