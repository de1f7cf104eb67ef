"""Command-line interface: ``python -m setsearch <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from setsearch import plans, streaming
from setsearch.runtime import build_session

Job = Callable[..., DataFrame]

# A job's subcommand exposes an option if the job has a parameter with the same name.
_OPTIONS = {
    "out_dir": {"help": "folder of the output tables; a new scratch folder if omitted"},
    "category": {"help": "work on this category only"},
    "set_size": {"type": int, "help": "work on sets of this size only"},
    "min_dps": {"type": float, "help": "use only listings with at least this dps"},
    "max_price": {"type": int, "help": "use only listings that cost at most this much"},
    "target_score": {
        "type": float,
        "help": "report only sets with at least this score",
    },
    "plex_rate": {"type": int, "help": "what one plex is worth in isk (%(default)s)"},
    "max_sets": {
        "type": int,
        "help": "fail at once if one pool and tier has more sets to try than this",
    },
    "batch_days": {"type": int, "help": "days of refreshes per batch (%(default)s)"},
    "most_batches": {
        "type": int,
        "help": "compact a table once it has more batches than this (%(default)s)",
    },
    "owner_id": {"type": int, "help": "work for this owner only"},
    "targets": {
        "type": float,
        "nargs": "+",
        "help": "report each market search at these scores",
    },
    "item_prefix": {
        "help": "what item ids start with; a site's address makes them links (%(default)s)"
    },
    "strict": {
        "action": "store_true",
        "help": "fail if a buyable item lacks a price or a statistic",
    },
    "keep_history": {
        "action": "store_true",
        "help": "add to the stored listings instead of replacing them",
    },
    "keep_extras": {
        "action": "store_true",
        "help": "store the feed's unknown fields as further columns",
    },
    "reuse_sets": {
        "action": "store_true",
        "help": "report on the sets already stored instead of searching",
    },
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the batch and streaming packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's functions whose required parameters are exactly ``spark`` and ``data_dir``."""

    def is_job(member: object) -> bool:
        parameters = (
            inspect.signature(member).parameters.values()
            if inspect.isfunction(member)
            else []
        )
        return [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ]

    return dict(inspect.getmembers(module, is_job))


def build_parser(offered: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="setsearch", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted((offered or discover_jobs()).items()):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for option, parameter in list(inspect.signature(job).parameters.items())[2:]:
            command.add_argument(
                f"--{option.replace('_', '-')}",
                default=parameter.default,
                **_OPTIONS[option],
            )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Job] | None = None
) -> None:
    args = vars(build_parser(offered).parse_args(argv))
    job, save_path, master = (args.pop(name) for name in ("job", "save", "master"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("setsearch").setLevel(logging.INFO)
    result = job(build_session(master), **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)
