"""Change tracking for the order tables, which receive both new files and commits from other jobs."""

from collections.abc import Callable, Iterable, Sequence
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import as_build_side, key_range_filter, union_by_name
from tallyhouse.session import create_small_task_session
from tallyhouse.sources.schemas import get_primary_key
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import COMMITS_DIR, Write, create_empty_df
from tallyhouse.streaming.runner import Progress, Stream

ORDER_TABLES = ("order_headers", "order_items", "payments")


class ChangedOrdersStream(Stream):
    """A stream that recomputes each changed order from the current tables.

    Per-order state is kept in a stored table rather than in Spark's state store, so it needs no
    eviction and reprocessing an order is idempotent.
    """

    def follow(
        self,
        source_tables: Sequence[str],
        state_table: str,
        build_writes: Callable[[Shop], Iterable[Write]],
    ) -> None:
        """Commit the writes for each micro-batch of new commits and new files in ``source_tables``.

        ``build_writes`` receives a view of the store with the order tables and ``state_table``
        filtered to the changed orders.
        """
        spark = self._shop.spark
        source = Shop(self._shop.spark, self._data_dir)
        # A new manifest only triggers a micro-batch, which then looks up the committed changes.
        change_streams = [
            spark.readStream.text(f"{root}/{{{COMMITS_DIR}}}").selectExpr(
                "bigint(NULL) AS order_id"
            )
            for root in dict.fromkeys((self._shop.root, source.root))
        ]
        for table in source_tables:
            folder = source.plain_folder_of(table) or source.root
            change_streams.append(
                self._files(folder, table).select("order_id", lit(table).alias("table"))
            )

        def process_batch(batch_df: DataFrame, progress: Progress) -> None:
            stores_by_table = self._holders(batch_df)
            committed_id_dfs = (
                self._committed(store, table, state_table)
                for table, store in stores_by_table.items()
            )
            # The first batch, or one after a long downtime, can include every order.
            session = create_small_task_session(
                spark, stores_by_table["order_items"].size("order_items")
            )
            incoming_ids_df = batch_df.select("order_id")
            all_ids_df = union_by_name(
                [
                    create_empty_df(session, incoming_ids_df.schema),
                    incoming_ids_df,
                    *committed_id_dfs,
                ]
            )
            changed_ids_df = as_build_side(all_ids_df.dropna().distinct())
            if self.has_started() and changed_ids_df.isEmpty():
                return
            range_filter = key_range_filter(changed_ids_df, "order_id")
            filtered_tables = {}
            for table, store in {**stores_by_table, state_table: self._shop}.items():
                view = store.in_session(session)
                is_keyed_by_order = get_primary_key(table) == "order_id"
                df = (
                    view.read_part(table, range_filter)
                    if is_keyed_by_order
                    else view.read(table)
                )
                filtered_tables[table] = df.filter(range_filter).join(
                    changed_ids_df, "order_id", "left_semi"
                )
            processed_versions = {
                self._mark(store): store.version for store in stores_by_table.values()
            }
            writes = build_writes(self._shop.with_rows(**filtered_tables))
            self._shop.commit(writes, progress | processed_versions | {self._name: 0})

        # Use a separate checkpoint per input folder so one store can ingest from several.
        self._for_each(
            union_by_name(change_streams),
            process_batch,
            f"{self._name}-{crc32(source.root.encode()):08x}",
        )

    def _holders(self, batch_df: DataFrame) -> dict[str, Shop]:
        """Map each order table to the target store if it was written there, otherwise to the source."""
        source = Shop(self._shop.spark, self._data_dir)
        stores_by_table = {}
        for table in ORDER_TABLES:
            target_prefix = f"{self._shop.root}/{table}/"
            is_in_target = any(
                path.startswith(target_prefix)
                for path in self._shop.files(table).folders
            )
            stores_by_table[table] = self._shop if is_in_target else source
            source_path = f"{source.plain_folder_of(table)}/{table}.parquet"
            is_source_replaced = (
                self.has_started()
                and source_path not in stores_by_table[table].files(table).folders
            )
            if (
                is_source_replaced
                and not batch_df.filter(col("table") == table).isEmpty()
            ):
                raise ValueError(
                    f"Files arrived in {source_path}, which a load or compaction replaced."
                )
        return stores_by_table

    def _mark(self, store: Shop) -> str:
        return f"{self._name} has seen {store.root}"

    def _committed(self, store: Shop, table: str, state_table: str) -> DataFrame:
        """Return order IDs from new folders of ``table``, plus all tracked IDs if it was replaced."""
        last_version = max(self._shop.last_batch(self._mark(store)), 0)
        previous_folders = store.as_of(last_version).files(table).folders
        current_folders = store.files(table).folders
        tracked_ids_df = (
            self._shop.read(state_table)
            .select("order_id")
            .filter(lit(previous_folders[:1] != current_folders[:1]))
        )
        new_folders = [
            folder for folder in current_folders if folder not in previous_folders
        ]
        reader = store.spark.read.schema("order_id bigint")
        return (
            tracked_ids_df.union(reader.parquet(*new_folders))
            if new_folders
            else tracked_ids_df
        )
