"""Control totals and KPI summaries for the stored datasets."""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, nullif, when

from sluicebox.functions.measures import stable_sum
from sluicebox.functions.text import column_named
from sluicebox.operators.joins import union_all
from sluicebox.plans.datasets import DATASETS, KPIS, PUBLISHED
from sluicebox.plans.feeds import CUSTOMERS, FEEDS
from sluicebox.plans.kpis import unpivot_kpis
from sluicebox.plans.silver import CURRENT_CUSTOMERS
from sluicebox.session import run_in_parallel, create_small_df
from sluicebox.sources.csv_lines import header_names, stored_name
from sluicebox.sources.warehouse import GOLD, Warehouse, database_name


def control_totals(
    warehouse: Warehouse,
    updates: Sequence[int] = (),
    datasets: Iterable[str] = PUBLISHED,
) -> DataFrame:
    """Compute each stored dataset's ``row_count`` and control column ``total`` for reconciling runs.

    Returns one row per ``dataset`` and ``update_no``, using the snapshot after each of ``updates`` (the latest
    by default). All tables are read in one stage.
    """
    requested = product(updates or [warehouse.finished_updates], datasets)
    snapshots = [
        (index, update_no, name, DATASETS[name].layer)
        for index, (update_no, name) in enumerate(requested)
    ]

    def read_control_values(snapshot: tuple[int, int, str, str]) -> DataFrame:
        snapshot_id, update_no, name, layer = snapshot
        df = warehouse.table(layer, name).read(as_of=update_no)
        return df.selectExpr(
            f"{snapshot_id} AS state",
            f"double({DATASETS[name].control_column or 'NULL'}) AS value",
        )

    values_df = union_all(
        run_in_parallel(warehouse.spark, read_control_values, snapshots)
    )
    totals_df = values_df.groupBy("state").agg(
        count("*").alias("row_count"), stable_sum("value").alias("total")
    )
    snapshots_df = create_small_df(
        warehouse.spark,
        snapshots,
        "state int, update_no int, dataset string, layer string",
    )
    return (
        snapshots_df.join(totals_df, "state", "left")
        .fillna(0, ["row_count"])
        .drop("state")
    )


def totals_by_name(spark: SparkSession, environment: str) -> DataFrame:
    """Compute control totals via the catalog, listing undeclared columns with non-null values in ``added_columns``."""
    declared_columns = {
        table: set(columns)
        for feed in FEEDS.values()
        for table, columns in (
            (feed.raw_table, feed.raw_columns),
            (feed.clean_table, feed.columns),
            (feed.rejected_table, feed.columns),
        )
    } | {CURRENT_CUSTOMERS: set(CUSTOMERS.columns)}

    def compute_totals(name: str) -> DataFrame:
        dataset = DATASETS[name]
        df = spark.sql(
            f"SELECT * FROM {database_name(environment, dataset.layer)}.{name}"
        )
        extra_columns = (
            sorted(set(header_names(df)) - declared_columns[name])
            if name in declared_columns
            else []
        )
        populated_names = (
            when(count(column_named(stored_name(column))) > 0, column)
            for column in extra_columns
        )
        control_column = (
            col(dataset.control_column) if dataset.control_column else lit(None)
        )
        return df.agg(
            lit(name).alias("dataset"),
            lit(dataset.layer).alias("layer"),
            count("*").alias("row_count"),
            stable_sum(control_column.cast("double")).alias("total"),
            nullif(concat_ws(";", *populated_names), lit("")).alias("added_columns"),
        )

    return union_all(run_in_parallel(spark, compute_totals, PUBLISHED))


def kpi_sheet(warehouse: Warehouse) -> DataFrame:
    """Unpivot all eight stored KPIs into ``kpi``, ``item`` and ``value``, as of the last completed update."""
    return unpivot_kpis({name: warehouse.read(GOLD, name) for name in KPIS})
