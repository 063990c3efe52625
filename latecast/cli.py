"""Delivery-delay analytics on Spark: load order files, score them, and run any job by name."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from latecast.catalog import jobs
from latecast.domain import STEP_DEPENDENCIES
from latecast.errors import InvalidSetting, LatecastError, UnusableInput
from latecast.operators.retrieval import RERANK_TOP_K
from latecast.plans.analysis import full_daily_analysis
from latecast.plans.policies import ask_policy_index
from latecast.plans.scoring import score_and_report_order_files
from latecast.session import build_session
from latecast.sources.files import Location
from latecast.sources.order_files import (
    ORDERS_TABLE,
    QUARANTINE_TABLE,
    load_orders,
    read_lines,
)
from latecast.sources.policy_index import PolicyIndex, read_markdown
from latecast.sources.store import WRITE_MODES, TableStore
from latecast.sources.tables import ORDER_COLUMNS, table_path


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("latecast").setLevel(logging.INFO)
    try:
        args.command(args)
    except LatecastError as error:
        print(f"latecast: {error}", file=sys.stderr)
        return 1
    return 0


def list_jobs(args: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run a job on a folder of input tables and show the first rows of its result."""
    job, settings = jobs()[args.job], dict(args.set)
    settings |= {
        name: getattr(args, name)
        for name in ("store_dir", "model_dir")
        if getattr(args, name)
    }
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(settings) - set(accepted)):
        raise InvalidSetting(
            f"{args.job} does not take {', '.join(unknown)}; it takes: {', '.join(accepted) or 'nothing'}"
        )
    job(_get_session(), args.data_dir, **settings).show(args.rows, truncate=60)


def ingest(args: argparse.Namespace) -> None:
    """Load CSV files of orders into a store, and quarantine their bad lines."""
    store = TableStore(_get_session(), args.store_dir)
    history = args.history_dir and Location(
        store.spark, table_path(args.history_dir, "deliveries")
    )
    if history and history.exists():
        raise InvalidSetting(f"{history.path} already exists")
    parsed = load_orders(
        store, read_lines(store.spark, _require_existing_path(store.spark, args.input))
    )
    parsed.groupBy("status").count().orderBy("status").show()
    if parsed.where("status = 'ok'").isEmpty():
        raise UnusableInput(
            f"{args.input} holds no readable order; see the table {QUARANTINE_TABLE}"
        )
    if history:
        store.read(ORDERS_TABLE).select(*ORDER_COLUMNS).write.parquet(history.path)


def score(args: argparse.Namespace) -> None:
    """Score CSV files of open orders with a saved model; publish predictions, delayed orders and summaries."""
    scored = score_and_report_order_files(
        _get_session(),
        None,
        args.store_dir,
        args.model_dir,
        args.input,
        args.mode,
        args.batch_date,
    )
    delayed_count, total_count = scored.selectExpr(
        "count_if(predict_delay = 1)", "count(*)"
    ).first()
    print(
        f"{delayed_count} of {total_count} orders are expected late; each file's report is in {args.store_dir}/exports"
    )


def analyse(args: argparse.Namespace) -> None:
    """Run the steps of the daily analysis, or resume an interrupted run."""
    steps = full_daily_analysis(
        _get_session(),
        args.data_dir,
        args.store_dir,
        args.model_dir,
        args.steps,
        args.run_id,
    )
    steps.show(truncate=False)


def index(args: argparse.Namespace) -> None:
    """Refresh a store's policy chunks from a folder of Markdown files."""
    store = TableStore(_get_session(), args.store_dir)
    documents = read_markdown(
        store.spark, _require_existing_path(store.spark, args.input)
    )
    PolicyIndex(store).refresh(documents).groupBy("action").count().orderBy(
        "action"
    ).show()


def ask(args: argparse.Namespace) -> None:
    """Answer a question from a store's policy index, building or refreshing the index if needed."""
    answer = ask_policy_index(
        _get_session(),
        args.data_dir,
        args.store_dir,
        args.question,
        args.containing,
        args.size,
    )
    print(answer.first().context)


def show(args: argparse.Namespace) -> None:
    """List a store's tables, or show the first rows of one."""
    store = TableStore(_get_session(), args.store_dir)
    if args.table:
        store.read(args.table).show(args.rows, truncate=60)
    else:
        print("\n".join(store.names()))


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not Location(spark, path).exists():
        raise InvalidSetting(f"the input {path} does not exist")
    return path


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    data_dir = {"required": True, "help": "folder of the input tables"}
    store_dir = {"required": True, "help": "root of the table store"}
    model_dir = {
        "help": "root of the model store (default: 'models' in the table store)"
    }
    files = {"required": True, "help": "a CSV file, or a folder of them"}
    rows = {"type": int, "default": 20, "help": "rows to show"}
    commands = {
        "jobs": (list_jobs, {}),
        "run": (
            run,
            {
                "job": {"choices": jobs(), "metavar": "JOB"},
                "--data-dir": data_dir,
                "--store-dir": {**store_dir, "required": False},
                "--model-dir": model_dir,
                "--set": {
                    "type": _parse_setting,
                    "action": "append",
                    "default": [],
                    "metavar": "NAME=VALUE",
                    "help": "another argument of the job, as text or JSON",
                },
                "--rows": rows,
            },
        ),
        "ingest": (
            ingest,
            {
                "--input": files,
                "--store-dir": store_dir,
                "--history-dir": {
                    "help": "also write the orders as this folder's training history"
                },
            },
        ),
        "score": (
            score,
            {
                "--input": files,
                "--store-dir": store_dir,
                "--model-dir": model_dir,
                "--mode": {
                    "choices": WRITE_MODES,
                    "default": "replace",
                    "help": "what happens to earlier daily predictions",
                },
                "--batch-date": {
                    "type": date.fromisoformat,
                    "default": datetime.now(UTC).date(),
                    "help": "default: today",
                },
            },
        ),
        "analyse": (
            analyse,
            {
                "--data-dir": data_dir,
                "--store-dir": store_dir,
                "--model-dir": model_dir,
                "--steps": {
                    "nargs": "+",
                    "choices": STEP_DEPENDENCIES,
                    "default": tuple(STEP_DEPENDENCIES),
                },
                "--run-id": {"help": "default: a fingerprint of the input files"},
            },
        ),
        "index": (
            index,
            {
                "--input": {**files, "help": "a folder of Markdown files"},
                "--store-dir": store_dir,
            },
        ),
        "ask": (
            ask,
            {
                "question": {},
                "--data-dir": data_dir,
                "--store-dir": store_dir,
                "--containing": {
                    "default": "",
                    "help": "search only the chunks that contain this text",
                },
                "--size": {
                    "type": int,
                    "default": RERANK_TOP_K,
                    "help": "chunks to return",
                },
            },
        ),
        "show": (
            show,
            {"table": {"nargs": "?"}, "--store-dir": store_dir, "--rows": rows},
        ),
    }
    parser = argparse.ArgumentParser(prog="latecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument, options in arguments.items():
            subparser.add_argument(argument, **options)
    return parser
