"""Update a retail data warehouse and run reports on it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sluicebox.models.categories import suggest_categories
from sluicebox.models.demand import forecast_demand
from sluicebox.models.failures import score_failures
from sluicebox.models.recommendations import recommend_products
from sluicebox.models.segments import segment_customers
from sluicebox.plans import access, erasure
from sluicebox.plans.batch import WholeFeeds
from sluicebox.plans.datasets import DATASETS, PUBLISHED
from sluicebox.plans.feeds import CUSTOMERS, ORDERS, PAYMENTS
from sluicebox.plans.kpis import PUBLISHED_SUCCESS_LABEL
from sluicebox.plans.pipeline import Pipeline
from sluicebox.plans.star import StoredStar
from sluicebox.reports import (
    customers,
    exports,
    loads,
    payments,
    prices,
    quality,
    revenue,
    sketches,
    totals,
    values,
)
from sluicebox.session import run_in_parallel, session_builder
from sluicebox.sources.catalog import register_views
from sluicebox.sources.landing import CsvFolders, FeedTables
from sluicebox.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse, database_name
from sluicebox.streaming.changes import (
    update_customer_history,
    update_latest_customers,
    update_latest_orders,
)
from sluicebox.streaming.payments import (
    update_daily_payments,
    update_distinct_payments,
    update_payment_matches,
)
from sluicebox.streaming.revenue import update_monthly_revenue, update_revenue_kpis


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


LOAD_REPORTS = _index_by_name(
    totals.control_totals,
    totals.kpi_sheet,
    loads.row_accounts,
    loads.file_lineage,
    loads.column_history,
    erasure.personal_data,
)
FEED_REPORTS = _index_by_name(
    values.cast_failures,
    values.cleaning_effects,
    values.failed_checks,
    quality.duplicate_keys,
    quality.missing_parents,
    quality.refused_with_reasons,
    quality.reject_reasons,
    quality.file_quality,
    quality.reject_cascade,
    quality.late_arrivals,
    sketches.feed_profile,
    sketches.hot_ids,
    customers.identity_groups,
    prices.price_history,
    prices.point_in_time_prices,
)
STAR_REPORTS = _index_by_name(
    revenue.measures_by_month,
    revenue.revenue_cube,
    revenue.top_products_per_category,
    payments.success_rate_by_method,
    payments.order_settlement,
    payments.double_charges,
    payments.amount_outliers,
    sketches.amount_quantiles,
    customers.customer_value,
    customers.signup_cohorts,
    suggest_categories,
)
DATED_REPORTS = _index_by_name(
    score_failures, segment_customers, forecast_demand, recommend_products
)

# Maps each optional incremental table to its update function and that function's raw input feeds.
TRACKED_TABLES = {
    "customers_latest": (update_latest_customers, [CUSTOMERS]),
    "customer_history": (update_customer_history, [CUSTOMERS]),
    "orders_latest": (update_latest_orders, [ORDERS]),
    "payments_distinct": (update_distinct_payments, [PAYMENTS]),
    "daily_payments": (update_daily_payments, [PAYMENTS]),
    "payment_matches": (update_payment_matches, [ORDERS, PAYMENTS]),
    "monthly_revenue": (update_monthly_revenue, []),
    "revenue_kpis": (update_revenue_kpis, []),
}


def _create_pipeline(warehouse: Warehouse, args: argparse.Namespace) -> Pipeline:
    landing = {"csv": CsvFolders, "parquet": FeedTables}[args.format](
        args.landing, dict(args.folder)
    )
    allow_list = (
        warehouse.spark.read.load(args.allow_list, args.format, header=True)
        if args.allow_list
        else None
    )
    return Pipeline(
        warehouse,
        landing,
        allow_list,
        args.user,
        args.success_label,
        args.reject_if_missing,
    )


def _update(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Process the data that has landed since the last update."""
    selected = args.only and [
        name for name in PUBLISHED if {name, DATASETS[name].layer} & set(args.only)
    ]
    _create_pipeline(warehouse, args).update(selected)


def _full_refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild every dataset from all landed data."""
    _create_pipeline(warehouse, args).full_refresh()


def _readmit(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Reprocess quarantined orders and payments whose parent records arrived late."""
    _create_pipeline(warehouse, args).readmit_orphans()


def _track(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Update optional incremental tables from the data the pipeline has loaded."""

    def update_table(name: str) -> None:
        update_fn, feeds = TRACKED_TABLES[name]
        update_fn(
            warehouse,
            *(warehouse.table(BRONZE, feed.raw_table).stream() for feed in feeds)
        )

    with warehouse.update():
        run_in_parallel(warehouse.spark, update_table, set(args.tables))


def _report(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a report or a model on the stored tables."""
    if args.name in LOAD_REPORTS:
        return LOAD_REPORTS[args.name](warehouse)
    if args.name in FEED_REPORTS:
        return FEED_REPORTS[args.name](WholeFeeds.of(warehouse))
    if args.name in STAR_REPORTS:
        return STAR_REPORTS[args.name](StoredStar(warehouse))
    return DATED_REPORTS[args.name](StoredStar(warehouse), args.day)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the stored tables, which are named like prod_gold.fact_orders or prod_gold_fact_orders."""
    if not warehouse.spark.catalog.databaseExists(
        database_name(warehouse.environment, GOLD)
    ):
        warehouse.publish()
    register_views(warehouse)
    return warehouse.spark.sql(args.statement)


def _register(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Register the current tables in a different catalog from the one used for updates."""
    warehouse.publish()


def _access(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Apply any allow-list changes, then list the users who may see customer email addresses."""
    if args.load:
        access.store_allow_list(
            warehouse, warehouse.spark.read.csv(args.load, header=True)
        )
    for action, users in ((access.grant, args.grant), (access.revoke, args.revoke)):
        for user in users:
            action(warehouse, user)
    return access.allow_list(warehouse)


def _erase(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Erase inactive customers' names and emails, and list the directories to delete to complete the erasure."""
    erasure.erase_inactive(warehouse, args.inactive_since)
    _superseded(warehouse, args)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite a directory with a denormalised, masked payments table, partitioned by order month."""
    exports.export_star(StoredStar(warehouse), args.target)


def _sample(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export a masked sample of customers and their related records as a landing directory."""
    exports.export_sample(StoredStar(warehouse), args.target, args.share)


def _superseded(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the directories no longer referenced by any current table."""
    print(*warehouse.superseded(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--root", required=True, help="the folder that holds the environments"
    )
    warehouse_parser.add_argument(
        "--environment", default="prod", help="such as dev, uat or prod"
    )

    pipeline_parser = argparse.ArgumentParser(add_help=False)
    pipeline_parser.add_argument(
        "--landing",
        required=True,
        help="where files land, with {feed} for each feed's folder",
    )
    pipeline_parser.add_argument(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="of feeds and allow-list",
    )
    pipeline_parser.add_argument(
        "--folder",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEED", "NAME"),
        help="a folder with another name",
    )
    pipeline_parser.add_argument(
        "--allow-list", help="a table of emails to use instead of the stored allow-list"
    )
    pipeline_parser.add_argument(
        "--user", help="whom masked_customers is for; by default the session's user"
    )
    pipeline_parser.add_argument(
        "--success-label",
        default=PUBLISHED_SUCCESS_LABEL,
        help="pass SUCCESS for a real rate",
    )
    pipeline_parser.add_argument(
        "--reject-if-missing",
        choices=["all", "any"],
        default="all",
        help="of an order's parents",
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    output_parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print if there is no --output",
    )

    parser = argparse.ArgumentParser(prog="sluicebox", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            parents=[warehouse_parser, *parents],
        )
        subparser.set_defaults(run=run)
        return subparser

    add_command("update", _update, pipeline_parser).add_argument(
        "--only",
        nargs="+",
        choices=[BRONZE, SILVER, GOLD, *PUBLISHED],
        metavar="NAME",
        help="datasets or whole layers",
    )
    add_command("full-refresh", _full_refresh, pipeline_parser)
    add_command("readmit", _readmit, pipeline_parser)
    add_command("track", _track).add_argument(
        "tables", nargs="+", choices=TRACKED_TABLES
    )
    report_parser = add_command("report", _report, output_parser)
    report_parser.add_argument(
        "name", choices=[*LOAD_REPORTS, *FEED_REPORTS, *STAR_REPORTS, *DATED_REPORTS]
    )
    report_parser.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="models learn from before it",
    )
    add_command("sql", _sql, output_parser).add_argument("statement")
    add_command("register", _register)
    access_parser = add_command("access", _access, output_parser)
    access_parser.add_argument(
        "--load",
        metavar="CSV",
        help="replace the list by the email column of this file",
    )
    access_parser.add_argument("--grant", nargs="+", default=[], metavar="USER")
    access_parser.add_argument("--revoke", nargs="+", default=[], metavar="USER")
    add_command("erase", _erase).add_argument(
        "--inactive-since", type=date.fromisoformat, required=True, metavar="DAY"
    )
    add_command("export", _export).add_argument("target")
    sample_parser = add_command("sample", _sample)
    sample_parser.add_argument("target")
    sample_parser.add_argument("--share", type=float, default=0.1)
    add_command("superseded", _superseded)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one CLI command, creating a session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.run(
        Warehouse(
            spark or session_builder().getOrCreate(), args.root, args.environment
        ),
        args,
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
