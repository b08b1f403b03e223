"""`python -m paysieve.llm REPORT --data FOLDER`: apply one operator to a stored corpus."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, isfunction

from paysieve.llm import queries
from paysieve.session import build_session

REPORTS = {
    name: report
    for name, report in getmembers(queries, isfunction)
    if report.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m paysieve.llm", description=queries.__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the stored corpus"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write Parquet here, not a preview"
    )
    args = parser.parse_args(argv)
    result_df = REPORTS[args.report](
        build_session(f"paysieve {args.report}"), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
