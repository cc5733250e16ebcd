"""Table, ledger, checkpoint and model locations for a warehouse environment."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from feiralake.entities import LOADED_AT, Bronze, Entity
from feiralake.sources.folders import Folder
from feiralake.sources.ledger import Ledger
from feiralake.sources.tables import CatalogTable, FolderTable, Table

ENVIRONMENTS = ("prd", "dev")
LAYERS = ("bronze", "silver", "gold", "quality", "quarantine")


@dataclass(frozen=True)
class Warehouse:
    """Provides access to tables by layer and name within the environment `env`.

    Tables are stored at `<root>/<layer>_<env>/<name>` or, if `catalog` is set, as
    `<catalog>.<database_prefix><layer>_<env>.<name>`. `external_bronze` overrides the bronze
    source, for example with a snapshot. Works with any SparkSession without changing its config.
    """

    spark: SparkSession
    root: str
    env: str = "prd"
    catalog: str | None = None
    table_format: str = "parquet"
    external_bronze: Bronze | None = None
    database_prefix: str = ""

    def __post_init__(self) -> None:
        if self.env not in ENVIRONMENTS:
            raise ValueError(
                f"environment must be one of {ENVIRONMENTS}, not {self.env!r}"
            )

    def table(self, layer: str, name: str) -> Table:
        if layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}, not {layer!r}")
        if self.catalog:
            database = f"{self.catalog}.{self.database_prefix}{layer}_{self.env}"
            return CatalogTable(self.spark, database, name, self.table_format)
        return FolderTable(self._folder(layer, name), self.table_format)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def publish(
        self, layer: str, name: str, df: DataFrame, mode: str = "overwrite"
    ) -> DataFrame:
        """Write `df` to a table and return the table's updated contents."""
        table = self.table(layer, name)
        table.save(df, mode)
        return table.read()

    @property
    def bronze(self) -> Bronze:
        """The bronze tables, with each entity's columns and the ingestion timestamp."""
        return self.external_bronze or Bronze(self._read_bronze)

    def ledger(self, job_name: str) -> Ledger:
        return Ledger(self._folder("ledgers", quote(job_name, safe="")))

    def stream_checkpoint(self, job_name: str) -> Folder:
        return self._folder("streams", job_name)

    def model_folder(self, name: str) -> Folder:
        return self._folder("models", name)

    def _read_bronze(self, entity: Entity) -> DataFrame:
        return self.read("bronze", entity.name).select(*entity.columns, LOADED_AT)

    def _folder(self, namespace: str, name: str) -> Folder:
        return Folder(self.spark, self.root) / f"{namespace}_{self.env}" / name
