"""Manage an environment's allow-list of users who may view customer email addresses.

Changes apply immediately to ``<environment>_gold.customers``, and to ``masked_customers`` on its next refresh.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sluicebox.session import create_small_df
from sluicebox.sources.warehouse import Warehouse


def store_allow_list(warehouse: Warehouse, users_df: DataFrame) -> None:
    """Overwrite the allow-list with the ``email`` column of ``users_df``, without normalising or deduplicating it."""
    warehouse.access.replace(users_df.select("email"))
    # Reopen the environment, as it may have been updated since ``warehouse`` was opened.
    Warehouse(
        warehouse.spark, warehouse.root, warehouse.environment, named=warehouse.named
    ).publish()


def allow_list(warehouse: Warehouse) -> DataFrame:
    """Return the stored allow-list, or an empty DataFrame if there is none."""
    return (
        warehouse.access.read()
        if warehouse.access.exists()
        else create_small_df(warehouse.spark, [], "email string")
    )


def grant(warehouse: Warehouse, user: str) -> None:
    """Add ``user`` to the allow-list without creating a duplicate entry."""
    user_df = create_small_df(warehouse.spark, [(user,)], "email string")
    store_allow_list(
        warehouse, _allow_list_without_user(warehouse, user).union(user_df).coalesce(1)
    )


def revoke(warehouse: Warehouse, user: str) -> None:
    """Remove all allow-list entries that exactly match ``user``."""
    store_allow_list(warehouse, _allow_list_without_user(warehouse, user))


def _allow_list_without_user(warehouse: Warehouse, user: str) -> DataFrame:
    return allow_list(warehouse).filter(~col("email").eqNullSafe(user))
