"""Named access to the marketplace tables, with constructors for opening them in a job."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import apply_defaults, new_scratch_path
from tallyhouse.sources.store import Staged, TableStore

# Name prefix for folders of bucketed files. The temporary view over a folder shares its name.
BUCKETED_TABLE_PREFIX = "tallyhouse_buckets_"

# Each task writes one file per bucket. Above this limit, files get too small and a shuffle is cheaper.
MAX_FILES_PER_TASK = 256


class _TableDescriptor:
    """Descriptor that reads the table matching its attribute name."""

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, shop: "Shop | None", owner: type) -> DataFrame:
        return self if shop is None else shop.read(self._name)


class Shop(TableStore):
    """A consistent snapshot of the marketplace tables. Every job starts by opening one."""

    categories = _TableDescriptor()
    sellers = _TableDescriptor()
    customers = _TableDescriptor()
    products = _TableDescriptor()
    inventory = _TableDescriptor()
    order_headers = _TableDescriptor()
    order_items = _TableDescriptor()
    payments = _TableDescriptor()
    shippings = _TableDescriptor()

    def __init__(
        self, spark: SparkSession, root: str, start_from: str | None = None
    ) -> None:
        apply_defaults(spark)
        super().__init__(spark, root, start_from)

    @classmethod
    def for_update(
        cls, spark: SparkSession, data_dir: str, store_dir: str | None
    ) -> "Shop":
        """Open a job's target store. A new store is initialized with the tables in ``data_dir``.

        Without ``store_dir``, the job is a dry run that writes to a new folder under the shared folder.
        """
        return cls(spark, store_dir or new_scratch_path(spark), start_from=data_dir)

    @classmethod
    def for_load(cls, spark: SparkSession, store_dir: str | None) -> "Shop":
        """Open the target store for a load. Tables that do not exist yet read as empty."""
        shop = cls(spark, store_dir or new_scratch_path(spark))
        shop._state = replace(shop._state, starts_empty=True)
        return shop

    def stage_in_buckets(
        self, table: str, df: DataFrame, join_key: str, num_buckets: int
    ) -> Staged:
        """Stage a bucketed overwrite of ``table`` for shuffle-free joins on ``join_key`` in this session.

        Spark only writes bucketed tables through its catalog. The catalog table is immediately
        replaced with a temporary view, leaving the data files in place.
        """
        view_name = BUCKETED_TABLE_PREFIX + uuid.uuid4().hex
        folder = f"{self.root}/{table}/{view_name}"
        catalog_table = f"{view_name}_entry"
        if num_buckets > MAX_FILES_PER_TASK:
            df = df.repartition(num_buckets, join_key)
        df.write.bucketBy(num_buckets, join_key).sortBy(join_key).saveAsTable(
            catalog_table, "parquet", path=folder
        )
        try:
            self.spark.table(catalog_table).createTempView(view_name)
        finally:
            self.spark.sql(f"DROP TABLE {catalog_table}")
        return Staged("replace", table, folder, df.schema.toNullable())

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        view_name = folders[0].rpartition("/")[2]
        if (
            len(folders) == 1
            and view_name.startswith(BUCKETED_TABLE_PREFIX)
            and self.spark.catalog.tableExists(view_name)
        ):
            return self.spark.table(view_name)
        return super()._scan(schema, folders)


def create_snapshot(spark: SparkSession, data_dir: str) -> str:
    """Snapshot ``data_dir`` and return the snapshot path, so multiple reports read consistent data.

    Only a manifest is written; no rows are copied.
    """
    snapshot = Shop.for_update(spark, data_dir, None)
    snapshot.publish([])
    return snapshot.root
