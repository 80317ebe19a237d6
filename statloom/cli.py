"""Command-line interface: `python -m statloom JOB INPUT_DIR [options]`. Options are derived from job parameters."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from statloom.jobs import JOBS
from statloom.session import build_session


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Type converter and help text for each supported job parameter.
_OPTIONS = {
    "output_dir": (
        str,
        "where the job stores its tables and reports; by default a new working folder",
    ),
    "csv_dir": (
        str,
        "the folder with one folder of CSV files per source; by default `csv` in the input folder",
    ),
    "run_date": (date.fromisoformat, "the day on which open intervals end"),
    "site_url": (str, "the site that the pages' links are relative to"),
    "cut_off": (
        _parse_utc_timestamp,
        "the moment that divides earlier from later input, in UTC unless it says otherwise",
    ),
    "forecast_from": (
        date.fromisoformat,
        "the first month to forecast; only earlier ones are trained on",
    ),
    "block_size": (int, "about how many regions a task correlates with as many others"),
    "every": (
        str,
        "keep running, and look for new files at this interval, such as '5 minutes'",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("statloom").setLevel(logging.INFO)
    result = JOBS[name](build_session(name), **options)
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="statloom", description="Build statistical panels from landed tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input_dir", help="the folder that the job reads")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            converter, help_text = _OPTIONS[parameter.name]
            default = (
                date.today() if parameter.name == "run_date" else parameter.default
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=converter,
                default=default,
                help=f"{help_text} (default: {default})" if default else help_text,
            )
        subparser.add_argument(
            "--save-as", help="a new Parquet folder for the job's result"
        )
    return parser
