"""Command-line interface for the jobs. The master and all Spark settings come from ``spark-submit`` or defaults."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from ledgerlight import schema
from ledgerlight.models import scoring
from ledgerlight.operators.changes import deciding_records
from ledgerlight.operators.kpis import KPI_NUMBERS, kpi
from ledgerlight.plans.age_group_refresh import AgeGroupRefresh
from ledgerlight.plans.customer_table import CustomerTable
from ledgerlight.plans.erasure import erase_customers
from ledgerlight.plans.gold_changes import ChangeThresholds
from ledgerlight.plans.layers import CsvMode
from ledgerlight.plans.medallion import run_medallion
from ledgerlight.plans.reconciliation import reconcile
from ledgerlight.plans.update_archive import UpdateArchive
from ledgerlight.sources import commits
from ledgerlight.sources.compaction import compact_table
from ledgerlight.sources.tables import FILE_FORMATS, Warehouse
from ledgerlight.streaming import (
    alerts,
    daily_counts,
    feeds,
    ingest,
    live_kpis,
    upserts,
)

Command = Callable[[SparkSession, Namespace], None]

CUSTOMER_TABLE = "current_customers"
TARGETS = {
    target.score: target for target in (scoring.EXIT_RISK, scoring.CARD_PROPENSITY)
}
# Maps each table name to the streaming job that maintains it and that job's input schema.
LIVE_TABLES = {
    "age_group_report": (live_kpis.start_age_group_report, schema.EXTRACT),
    "score_extremes": (live_kpis.start_score_extremes, schema.EXTRACT),
    "daily_update_counts": (daily_counts.start_daily_counts, schema.UPDATES),
    "attrition_alerts": (alerts.start_attrition_alerts, schema.UPDATES),
    CUSTOMER_TABLE: (upserts.start_upserts, schema.UPDATES),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerlight").setLevel(logging.INFO)
    options.command(SparkSession.builder.appName("ledgerlight").getOrCreate(), options)


def run(spark: SparkSession, options: Namespace) -> None:
    """Rebuild bronze, silver and the 34 gold tables from CSV files, and export gold."""
    baseline = options.earlier and Warehouse(
        spark, options.earlier, f"{options.database}_earlier", options.format
    )
    warehouse = _create_warehouse(spark, options)
    thresholds = ChangeThresholds(options.jump_share, options.jump_count)
    print(
        run_medallion(
            options.csv,
            warehouse,
            options.export,
            options.mode,
            options.set_aside,
            baseline,
            thresholds,
        )
    )


def show_kpi(spark: SparkSession, options: Namespace) -> None:
    """Compute one KPI over the stored silver table."""
    _write_or_show(
        kpi(_create_warehouse(spark, options).silver.attach().read(), options.number),
        options,
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of updates into the current customers table."""
    table = _create_warehouse(spark, options).table(CUSTOMER_TABLE)
    if options.extract:
        CustomerTable.start(spark.read.parquet(options.extract), table)
    if options.updates:
        CustomerTable(table).merge(
            spark.read.schema(schema.UPDATES).parquet(options.updates)
        )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Publish the age-group metrics for each month of updates not yet published."""
    job = AgeGroupRefresh(
        spark.read.parquet(options.extract),
        _create_warehouse(spark, options).table("age_groups"),
    )
    job.catch_up(spark.read.schema(schema.UPDATES).parquet(options.updates))
    _write_or_show(job.table.read(), options)


def reconcile_extract(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the updated extract against the next one and store the mismatched customers."""
    breaks = _create_warehouse(spark, options).table("reconciliation_breaks")
    updates = spark.read.schema(schema.UPDATES).parquet(options.updates)
    print(
        reconcile(
            spark.read.parquet(options.extract),
            updates,
            spark.read.parquet(options.next_extract),
            breaks,
        )
    )
    _write_or_show(breaks.read(), options)


def archive(spark: SparkSession, options: Namespace) -> None:
    """Idempotently append a batch of updates to the archive and compact its partitions."""
    update_archive = UpdateArchive(
        _create_warehouse(spark, options).table("update_archive")
    )
    update_archive.append(
        options.load, spark.read.schema(schema.UPDATES).parquet(options.updates)
    )
    print(update_archive.compact())


def erase(spark: SparkSession, options: Namespace) -> None:
    """Erase customers whose latest update is a delete from bronze, silver, gold and the export."""
    deleted = deciding_records(
        spark.read.schema(schema.UPDATES).parquet(options.updates)
    ).where("is_deleted")
    print(
        erase_customers(
            deleted,
            _create_warehouse(spark, options),
            options.export,
            options.set_aside,
        )
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table up to date from Parquet files that land in a folder."""
    start_query, input_schema = LIVE_TABLES[options.table]
    table = _create_warehouse(spark, options).table(options.table)
    start_query(
        feeds.read_parquet_stream(spark, options.source, input_schema),
        table,
        options.interval,
    ).awaitTermination()
    _write_or_show(table.read(), options)


def stream_csv(spark: SparkSession, options: Namespace) -> None:
    """Append CSV files to bronze and silver as they land in a folder."""
    warehouse = _create_warehouse(spark, options)
    lines = feeds.read_line_stream(spark, options.source)
    ingest.start_ingest(
        lines, warehouse.bronze, warehouse.silver, options.interval
    ).awaitTermination()


def train(spark: SparkSession, options: Namespace) -> None:
    """Train a scorecard on an extract, store it and report its holdout metrics."""
    extract = spark.read.parquet(options.extract)
    print(
        scoring.train_and_score(
            extract, TARGETS[options.target], _create_warehouse(spark, options)
        ).quality
    )


def score(spark: SparkSession, options: Namespace) -> None:
    """Score an extract with the stored scorecard."""
    extract = spark.read.parquet(options.extract)
    _write_or_show(
        scoring.score_with_stored_model(
            extract, TARGETS[options.target], _create_warehouse(spark, options)
        ),
        options,
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a catalog table's small files into fewer large ones."""
    print(compact_table(spark, options.table, options.target_file_bytes))


def list_leftovers(spark: SparkSession, options: Namespace) -> None:
    """List folders of superseded and incomplete files left by earlier runs, so that you can delete them."""
    for table in _create_warehouse(spark, options).layers():
        for folder in commits.list_leftover_folders(spark, table.folder):
            print(folder)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query, such as reports.country_report."""
    _write_or_show(
        resolve_name(f"ledgerlight.queries.{options.name}")(spark, options.data),
        options,
    )


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(
        spark, options.warehouse, options.database, options.format
    ).create()


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--database", default="default", help="database in which they are registered"
    )
    warehouse_args.add_argument("--format", default="parquet", choices=FILE_FORMATS)
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    stream_args = ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--source", required=True, help="folder in which files land"
    )
    stream_args.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or the like'
    )
    export_args = ArgumentParser(add_help=False)
    export_args.add_argument(
        "--export", required=True, help="folder that is to hold a copy of gold"
    )
    export_args.add_argument(
        "--set-aside", help="folder for whatever else the export folder holds"
    )
    update_args = ArgumentParser(add_help=False)
    update_args.add_argument(
        "--updates", required=True, help="Parquet files of updates"
    )
    model_args = ArgumentParser(add_help=False)
    model_args.add_argument("target", choices=TARGETS)
    model_args.add_argument(
        "--extract", required=True, help="Parquet files of customer rows"
    )

    parser = ArgumentParser("ledgerlight", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    subparser = add_command("run", run, warehouse_args, export_args)
    subparser.add_argument(
        "--csv", required=True, help="path or glob pattern of the CSV files"
    )
    subparser.add_argument(
        "--mode", type=CsvMode, default=CsvMode.LENIENT, choices=list(CsvMode)
    )
    subparser.add_argument(
        "--earlier",
        help="warehouse of an earlier run; gold is exported only if no figure has jumped",
    )
    subparser.add_argument(
        "--jump-share",
        type=float,
        default=ChangeThresholds.share,
        help="a jump exceeds this share",
    )
    subparser.add_argument(
        "--jump-count",
        type=int,
        default=ChangeThresholds.count,
        help="and, for a count, this number",
    )

    add_command("kpi", show_kpi, warehouse_args, output_args).add_argument(
        "number", type=int, choices=KPI_NUMBERS, metavar="1..34"
    )

    subparser = add_command("merge", merge, warehouse_args)
    subparser.add_argument(
        "--extract",
        help="Parquet files of customer rows to start from; needed the first time",
    )
    subparser.add_argument("--updates", help="Parquet files of updates")

    subparser = add_command(
        "refresh", refresh, warehouse_args, update_args, output_args
    )
    subparser.add_argument(
        "--extract", required=True, help="Parquet files of customer rows to start from"
    )

    subparser = add_command(
        "reconcile", reconcile_extract, warehouse_args, update_args, output_args
    )
    subparser.add_argument(
        "--extract",
        required=True,
        help="Parquet files of customer rows before the updates",
    )
    subparser.add_argument(
        "--next-extract",
        required=True,
        help="Parquet files of customer rows after them",
    )

    add_command("archive", archive, warehouse_args, update_args).add_argument(
        "load", help="a name for this load, such as its date"
    )
    add_command("erase", erase, warehouse_args, update_args, export_args)

    add_command(
        "stream", stream, warehouse_args, stream_args, output_args
    ).add_argument("table", choices=LIVE_TABLES)
    add_command("stream-csv", stream_csv, warehouse_args, stream_args)
    add_command("train", train, warehouse_args, model_args)
    add_command("score", score, warehouse_args, model_args, output_args)

    subparser = add_command("compact", compact)
    subparser.add_argument("table", help="name in the catalog")
    subparser.add_argument(
        "--target-file-bytes", type=int, help="by default, a size that suits the table"
    )

    add_command("leftovers", list_leftovers, warehouse_args)

    subparser = add_command("query", query, output_args)
    subparser.add_argument("name", help="module and function in ledgerlight.queries")
    subparser.add_argument("--data", required=True, help="folder of the input tables")
    return parser
