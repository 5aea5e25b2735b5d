"""Register warehouse tables as session-scoped temporary views without modifying the shared catalog."""

from sluicebox.functions.text import MASK_EMAIL_FUNCTION
from sluicebox.session import run_in_parallel
from sluicebox.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


def register_views(warehouse: Warehouse) -> list[str]:
    """Register the ``mask_email`` function and an ``<environment>_<layer>_<table>`` temporary view for each table.

    The views show each table as of the last completed update.
    """

    def register_view(table: tuple[str, str]) -> str:
        view_name = "_".join([warehouse.environment, *table])
        warehouse.read(*table).createOrReplaceTempView(f"`{view_name}`")
        return view_name

    warehouse.spark.sql(MASK_EMAIL_FUNCTION)
    return run_in_parallel(
        warehouse.spark, register_view, warehouse.stored_tables(BRONZE, SILVER, GOLD)
    )
