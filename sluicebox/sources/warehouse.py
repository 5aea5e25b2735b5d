"""Storage layout for an environment's tables and streaming checkpoints::

    <root>/<environment>/generation-0001/{bronze,silver,gold,state}/<table>
                                        /checkpoints/<stream>
                                        /updates/<number>
    <root>/<environment>/access

Environments are fully isolated. A full refresh builds the next generation alongside the current one, which
stays readable until the new one has completed its first update.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sluicebox.session import run_in_parallel
from sluicebox.sources.files import FileSystem
from sluicebox.sources.tables import Table
from sluicebox.sources.views import publish_customers_by_reader, publish_table

BRONZE, SILVER, GOLD, STATE = LAYERS = ("bronze", "silver", "gold", "state")
_GENERATION = "generation-"


def database_name(environment: str, layer: str) -> str:
    """Return the catalog database name for an environment's layer, such as ``prod_gold``."""
    return re.sub(r"\W", "_", f"{environment}_{layer}", flags=re.ASCII)


class Warehouse:
    """An environment's tables and checkpoints. Defaults to the latest generation with a completed update.

    Unless ``named`` is false, each update ends by publishing the tables as ``<environment>_<layer>.<table>``.
    The ``access`` allow-list is stored outside the generations, so it persists across full refreshes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "prod",
        generation: int | None = None,
        named: bool = True,
    ):
        self.spark = spark
        self.environment = environment
        self.named = named
        self._fs = FileSystem(spark, root)
        self.root = self._fs.absolute(root)
        self.access = Table(spark, f"{self.root}/{environment}/access")
        self._tables: dict[tuple[str, str], Table] = {}
        self.generation = generation or max(
            filter(self._finished_updates, self._generations()), default=1
        )
        self.path = self._folder(self.generation)
        self.finished_updates = self._finished_updates(self.generation)

    def table(self, layer: str, name: str) -> Table:
        """Return a writable table handle, which also sees writes from an in-progress or interrupted update."""
        if (layer, name) not in self._tables:
            table = Table(
                self.spark,
                f"{self.path}/{layer}/{name}",
                lambda: self.finished_updates + 1,
            )
            self._tables.setdefault((layer, name), table)
        return self._tables[layer, name]

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table as of the last completed update. Reads are consistent across tables, even during an update."""
        return self.table(layer, name).read(as_of=self.finished_updates)

    def stored_tables(self, *layers: str) -> list[tuple[str, str]]:
        """List ``(layer, name)`` for each table in the given layers that is available to ``read``."""
        table_ids = (
            (layer, name)
            for layer in layers
            for name in self._fs.names(f"{self.path}/{layer}")
        )
        return [
            table_id
            for table_id in table_ids
            if self.table(*table_id).exists(as_of=self.finished_updates)
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.path}/checkpoints/{stream_name}"

    @contextmanager
    def update(self) -> Iterator[int]:
        """Run one numbered update. An interrupted update is not recorded, and the next one reuses its number."""
        self.finished_updates = self._finished_updates(self.generation)
        update_no = self.finished_updates + 1
        for layer in LAYERS:
            self._fs.make_folder(f"{self.path}/{layer}")
        yield update_no
        self._fs.write_text(
            f"{self.path}/updates/{update_no}", datetime.now(timezone.utc).isoformat()
        )
        self.finished_updates = update_no
        self.publish()

    def publish(self) -> None:
        """Publish the bronze, silver and gold tables to the catalog as of the last completed update.

        The gold database also gets the current allow-list and the customer view with per-reader masking.
        """
        if not self.named:
            return
        databases = {layer: self._database(layer) for layer in (BRONZE, SILVER, GOLD)}

        def publish_view(table_id: tuple[str, str]) -> None:
            layer, name = table_id
            publish_table(
                self.table(layer, name),
                f"{databases[layer]}.{name}",
                as_of=self.finished_updates,
            )

        run_in_parallel(self.spark, publish_view, self.stored_tables(*databases))
        self._publish_access(databases[GOLD])

    def next_generation(self) -> "Warehouse":
        """Return a new generation of this environment, with no tables or checkpoints."""
        return Warehouse(
            self.spark,
            self.root,
            self.environment,
            max(self._generations(), default=0) + 1,
            self.named,
        )

    def superseded(self) -> list[str]:
        """List old generations and overwritten or failed writes for a retention job to delete once readers finish."""
        folders = [
            self._folder(generation)
            for generation in self._generations()
            if generation < self.generation
        ]
        for layer, name in self.stored_tables(*LAYERS):
            folders += self.table(layer, name).superseded(as_of=self.finished_updates)
        return folders

    def _publish_access(self, gold_database: str) -> None:
        if self.access.exists():
            publish_table(self.access, f"{gold_database}.access")
        else:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {gold_database}.access AS SELECT '' AS email WHERE false"
            )
        if self.table(GOLD, "dim_customer").exists(as_of=self.finished_updates):
            publish_customers_by_reader(self.spark, gold_database)

    def _database(self, layer: str) -> str:
        database = database_name(self.environment, layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        return database

    def _folder(self, generation: int) -> str:
        return f"{self.root}/{self.environment}/{_GENERATION}{generation:04d}"

    def _generations(self) -> list[int]:
        names = self._fs.names(f"{self.root}/{self.environment}")
        return [
            int(name.removeprefix(_GENERATION))
            for name in names
            if name.startswith(_GENERATION)
        ]

    def _finished_updates(self, generation: int) -> int:
        names = self._fs.names(f"{self._folder(generation)}/updates")
        return max((int(name) for name in names if name.isdigit()), default=0)
