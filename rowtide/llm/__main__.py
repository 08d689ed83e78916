"""Run a corpus job on a data folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rowtide.llm import jobs
from rowtide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    registry = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    }
    registry = {
        name: job for name, job in registry.items() if "data_dir" in job.__annotations__
    }
    parser = argparse.ArgumentParser(prog="python -m rowtide.llm", description=__doc__)
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in registry.items()
    )
    parser.add_argument("job", choices=registry, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument("result", help="new folder for the result")
    args = parser.parse_args(argv)
    registry[args.job](
        build_session(f"rowtide {args.job}"), args.data_dir
    ).write.parquet(args.result)


if __name__ == "__main__":
    main()
