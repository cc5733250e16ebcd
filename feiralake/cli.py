"""Command-line interface: `python -m feiralake --root FOLDER [--env dev] COMMAND ...`."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from feiralake.bronze.compaction import TARGET_FILE_BYTES, compact
from feiralake.bronze.file_audit import audit_files
from feiralake.bronze.load import load_files, load_report
from feiralake.bronze.quarantine import load_with_quarantine
from feiralake.bronze.sampling import populate_dev
from feiralake.bronze.withdrawal import withdraw_loads
from feiralake.entities import ENTITIES
from feiralake.gold.export import export_summaries
from feiralake.gold.kpis import executive_report
from feiralake.gold.sales import sales_from_silver
from feiralake.gold.seller_changes import merge_seller_summary
from feiralake.gold.star import refresh_star
from feiralake.gold.summaries import seller_summary
from feiralake.operators.ranking import preview
from feiralake.plans.derived import DERIVED_TABLES, build_tables
from feiralake.plans.erasure import erase_personal_data
from feiralake.plans.merges import MERGES, merge_load
from feiralake.plans.predictions import MODELS, build_demand_forecast, score, train
from feiralake.plans.run import Delivery, run_warehouse, delivery_from_folder
from feiralake.session import build_session
from feiralake.silver.refresh import (
    backfill_months,
    monthly_totals,
    refresh_consolidated,
)
from feiralake.sources.landing import read_archive
from feiralake.sources.tables import WRITE_MODES
from feiralake.sources.warehouse import ENVIRONMENTS, LAYERS, Warehouse
from feiralake.streaming.payment_match import match_payments, settle_open_notices
from feiralake.streaming.pickup import ingest_files
from feiralake.streaming.review_scores import track_review_scores
from feiralake.streaming.status_changes import track_status_changes
from feiralake.streaming.summaries import track_payments, track_product_summary

Command = Callable[[Warehouse, Namespace], DataFrame | None]

STREAMS = {
    "status-changes": track_status_changes,
    "payments": track_payments,
    "product-summary": track_product_summary,
    "review-scores": track_review_scores,
    "payment-match": match_payments,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feiralake").setLevel(logging.INFO)
    spark = build_session()
    warehouse = Warehouse(spark, args.root, args.env, args.catalog, args.format)
    result_df = args.command(warehouse, args)
    if result_df is not None:
        result_df.show(getattr(args, "rows", 1000), truncate=False)


def _run(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Load delivered files, rebuild silver, gold and the exports, and show the report."""
    run_warehouse(
        warehouse,
        _resolve_delivery(args),
        args.exports,
        run_id=args.run_id,
        load_time=args.load_time,
        single_file=not args.many_files,
        stop_after=args.stop_after,
    )
    return None if args.stop_after else executive_report(warehouse)


def _resolve_delivery(args: Namespace) -> Delivery | None:
    """Resolve input paths per entity. Explicit paths override those in the input directory."""
    explicit_paths = {}
    for entity, path in args.path:
        explicit_paths.setdefault(entity, []).append(path)
    default_paths = delivery_from_folder(args.input) if args.input else {}
    return {
        **default_paths,
        **explicit_paths,
        **dict.fromkeys(args.undelivered),
    } or None


def _load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Append the CSV files of one entity to its bronze table."""
    entity = ENTITIES[args.entity]
    load = load_files(warehouse, entity, args.path, args.load_time, args.load_id)
    return load_report(warehouse, load)


def _audit(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Store the audit of a landing archive as quality.file_audit, and preview its suspect files."""
    audit_df = audit_files(read_archive(warehouse.spark, args.archive))
    published_df = warehouse.publish("quality", "file_audit", audit_df)
    return published_df.where(
        "data_records = 0 OR NOT header_ok OR repeat_of IS NOT NULL"
    )


def _load_strict(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load a landing archive, sending damaged records to quarantine, and count these."""
    landing_df = read_archive(warehouse.spark, args.archive)
    rejected_df = load_with_quarantine(
        warehouse, landing_df, args.load_time, args.load_id
    )
    return rejected_df.groupBy("entity", "reason", "bad_column").count()


def _merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge one bronze load into the current orders, the payment summary or the address history."""
    merge_load(warehouse, ENTITIES[args.merged], args.load_id)


def _merge_sellers(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Bring the gold seller summary up to date with silver and publish what changed."""
    summary_df = seller_summary(sales_from_silver(warehouse))
    changes_df = merge_seller_summary(warehouse, summary_df, args.merge_id)
    return changes_df.groupBy("change_type").count()


def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Fit a model to all stored rows whose outcome is known, and store it."""
    train(warehouse, args.model)


def _score(warehouse: Warehouse, args: Namespace) -> None:
    """Apply the stored model and write its predictions to a gold table."""
    score(warehouse, args.model)


def _forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Forecast each category's weekly units into a gold table."""
    build_demand_forecast(warehouse, args.monday)


def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Build the named silver, gold or quality tables from the stored ones, in the order given."""
    build_tables(warehouse, args.tables, args.mode)


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Update the wide silver table with the bronze loads since its last refresh."""
    refresh_consolidated(warehouse)


def _refresh_star(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the gold fact table of sales and its three dimensions."""
    refresh_star(warehouse)


def _withdraw(warehouse: Warehouse, args: Namespace) -> None:
    """Take the loads of a period out of bronze, and restate silver, gold and the exports."""
    for name in args.entities:
        withdraw_loads(warehouse, ENTITIES[name], args.start, args.end)
    run_warehouse(warehouse, None, args.exports, single_file=not args.many_files)


def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase inactive buyers' personal data, and print the old versions that may still hold it."""
    cutoff = args.inactive_since
    single_file = not args.many_files
    for version in erase_personal_data(
        warehouse, cutoff, args.exports, single_file=single_file
    ):
        print(version)


def _backfill(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild some purchase months of the wide silver table."""
    return monthly_totals(backfill_months(warehouse, args.months)).orderBy(
        "purchase_month"
    )


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Write the three gold summaries as CSV."""
    export_summaries(warehouse, args.exports, single_file=not args.many_files)


def _report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the executive report."""
    return executive_report(warehouse)


def _preview(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the first rows of a table."""
    return preview(warehouse.read(args.layer, args.table), args.rows)


def _compact(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge the small files of a bronze table."""
    return compact(warehouse, ENTITIES[args.entity], args.target_bytes).orderBy(
        "load_month"
    )


def _sample(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Replace the bronze tables of dev by a sample of those of prd."""
    production = replace(warehouse, env="prd")
    dev = replace(warehouse, env="dev")
    return populate_dev(production.bronze, dev, args.hash_prefix)


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Load the CSV files of one entity as they appear in a folder, each once."""
    entity = ENTITIES[args.entity]
    ingest_files(warehouse, entity, args.path, args.interval)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a table current from the bronze loads as they come."""
    batch_options = (
        {"days_per_batch": args.days_per_batch} if args.days_per_batch else {}
    )
    STREAMS[args.job](warehouse, args.interval, **batch_options)


def _settle(warehouse: Warehouse, args: Namespace) -> None:
    """After the payment match has stopped, match its open notices with the payments so far."""
    settle_open_notices(warehouse)


def _list_superseded(warehouse: Warehouse, args: Namespace) -> None:
    """Print the earlier versions of a table, one per line, for a retention job to remove."""
    for version in warehouse.table(args.layer, args.table).superseded():
        print(version)


_ARGUMENTS = {
    "entity": {"choices": ENTITIES},
    "entities": {"nargs": "+", "choices": ENTITIES},
    "start": {
        "type": datetime.fromisoformat,
        "help": "the first load time to withdraw",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "the first later load time to keep",
    },
    "inactive_since": {
        "type": datetime.fromisoformat,
        "help": "buyers seen from then on stay",
    },
    "path": {"help": "a CSV file or a folder of them"},
    "archive": {"help": "a Parquet table of landing records"},
    "merged": {"choices": [entity.name for entity in MERGES]},
    "load_id": {"help": "the id of the load, or of the run that made it"},
    "merge_id": {"help": "the name under which the changes are published"},
    "model": {"choices": MODELS},
    "monday": {"type": date.fromisoformat, "help": "the first day to forecast"},
    "tables": {
        "nargs": "+",
        "choices": DERIVED_TABLES,
        "metavar": "TABLE",
        "help": "%(choices)s",
    },
    "months": {"nargs": "+", "metavar": "YYYY-MM"},
    "layer": {"choices": LAYERS},
    "table": {},
    "job": {"choices": STREAMS},
    "--input": {
        "help": "a folder with one subfolder per entity; leave out to only rebuild"
    },
    "--path": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("ENTITY", "PATH"),
        "help": "a file or folder of one entity; may be repeated",
    },
    "--undelivered": {
        "nargs": "+",
        "default": [],
        "choices": ENTITIES,
        "help": "sent nothing",
    },
    "--exports": {"required": True, "help": "the folder that receives the CSV exports"},
    "--many-files": {
        "action": "store_true",
        "help": "write each export with many tasks",
    },
    "--run-id": {"help": "repeat the id of an interrupted run to finish it"},
    "--load-id": {"help": "a load is done only once under the same id"},
    "--load-time": {"type": datetime.fromisoformat, "help": "by default now, in UTC"},
    "--stop-after": {"metavar": "STAGE", "help": "such as bronze.orders"},
    "--mode": {"choices": WRITE_MODES, "default": "overwrite"},
    "--rows": {"type": int, "default": 10},
    "--target-bytes": {"type": int, "default": TARGET_FILE_BYTES},
    "--hash-prefix": {
        "default": "0",
        "help": "each hex digit keeps one order in sixteen",
    },
    "--interval": {"help": "such as '5 minutes'; leave out to catch up and stop"},
    "--days-per-batch": {
        "type": int,
        "help": "days of loads per batch; not for review-scores",
    },
}

_COMMANDS: dict[str, tuple[Command, str]] = {
    "run": (
        _run,
        "--input --path --undelivered --exports --many-files --run-id --load-time --stop-after",
    ),
    "load": (_load, "entity path --load-id --load-time"),
    "audit": (_audit, "archive"),
    "load-strict": (_load_strict, "archive --load-id --load-time"),
    "build": (_build, "tables --mode"),
    "refresh": (_refresh, ""),
    "star": (_refresh_star, ""),
    "withdraw": (_withdraw, "start end entities --exports --many-files"),
    "erase": (_erase, "inactive_since --exports --many-files"),
    "backfill": (_backfill, "months"),
    "merge": (_merge, "merged load_id"),
    "merge-sellers": (_merge_sellers, "merge_id"),
    "export": (_export, "--exports --many-files"),
    "report": (_report, ""),
    "preview": (_preview, "layer table --rows"),
    "compact": (_compact, "entity --target-bytes"),
    "sample": (_sample, "--hash-prefix"),
    "watch": (_watch, "entity path --interval"),
    "stream": (_stream, "job --interval --days-per-batch"),
    "settle": (_settle, ""),
    "superseded": (_list_superseded, "layer table"),
    "train": (_train, "model"),
    "score": (_score, "model"),
    "forecast": (_forecast, "monday"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feiralake", description="Run the marketplace warehouse."
    )
    parser.add_argument(
        "--root", required=True, help="the folder that holds the warehouse"
    )
    parser.add_argument("--env", choices=ENVIRONMENTS, default="prd")
    parser.add_argument(
        "--catalog", help="keep the tables in this Spark catalog, not under --root"
    )
    parser.add_argument("--format", default="parquet", help="the format of the tables")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
