"""Run a corpus plan on a dataset directory and write the result as Parquet."""

import argparse

from minutebook.llm.plans import PLANS
from minutebook.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected plan."""
    plans_by_name = {plan.__name__: plan for plan in PLANS}
    parser = argparse.ArgumentParser(prog="minutebook.llm", description=__doc__)
    parser.add_argument("plan", choices=plans_by_name)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents, labels, benchmark and pages",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    plans_by_name[args.plan](
        build_session(f"minutebook {args.plan}"), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
