"""Keyed tables maintained batch by batch, applied exactly once.

A ``KeyedTable`` is a lake table with a key.  ``upsert`` replaces the
rows of the given keys and records the micro-batch id in the table's
build record; a batch whose id is not newer than the recorded one is
skipped, so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerstar.session import checkpoint_dir
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.tables import spread

BATCH_PREFIX = "batch:"
BLOCK = "key_block"
# Values per block of a table kept in blocks; the session may set it for new tables.
BLOCK_SIZE_CONF = "spark.ledgerstar.stateBlockSize"
DEFAULT_BLOCK_SIZE = 1_000_000


class KeyedTable:
    """A lake table with a key, updated one batch at a time.

    With ``block_by`` the table is split into blocks of consecutive values
    of that column, and a batch reads and rewrites only the blocks that
    hold keys it inserts or removes, so its cost follows the batch, not the
    table.  If rows are blocked by another column than their key, as lines
    by their order, a small table of places says in which blocks the rows of
    a range of keys lie.  It is written before the rows, and may name a few
    blocks too many but never too few.

    Every update is published at once: a reader, or a batch that runs again
    after a stop, sees all of it or nothing.  ``keep_for`` is how many seconds
    replaced blocks stay readable (by default as the lake does).
    """

    def __init__(self, lake: Lake, layer: str, name: str, keys: Sequence[str], schema: StructType,
                 block_by: str | None = None, keep_for: float | None = None):
        self.lake, self.layer, self.name = lake, layer, name
        self.keys = list(keys)
        self.schema = schema
        self.block_by, self.keep_for = block_by, keep_for
        self.places = f"{name}_places" if block_by not in (None, self.keys[0]) else None
        checkpoint_dir(lake.spark)

    def applied_batch(self) -> int:
        build = self.lake.current_build(self.layer, self.name) or ""
        return int(build[len(BATCH_PREFIX):]) if build.startswith(BATCH_PREFIX) else -1

    def _block_size(self) -> int:
        """Values per block, fixed when the table is first written."""
        known = self.lake.about(self.layer, self.name).get("block_size")
        return int(known or self.lake.spark.conf.get(BLOCK_SIZE_CONF, str(DEFAULT_BLOCK_SIZE)))

    def _block(self, column: str) -> Column:
        """The block of a value; rows without a value share one."""
        return F.coalesce(F.floor(F.col(column) / self._block_size()), F.lit(-1)).cast("int")

    def _blocks_of(self, values: DataFrame) -> DataFrame:
        return values.select(self._block(self.block_by).alias(BLOCK)).distinct()

    def _blocks_near(self, keys: DataFrame) -> DataFrame:
        """The blocks in which rows with these keys may lie."""
        ranges = keys.select(self._block(self.keys[0]).alias("key_range")).distinct()
        if self.places is None:
            return ranges.withColumnRenamed("key_range", BLOCK)
        if not self.lake.has(self.layer, self.places):
            return self.lake.spark.createDataFrame([], f"{BLOCK} int")
        return self.lake.read(self.layer, self.places).join(ranges, "key_range").select(BLOCK).distinct()

    def _read_blocks(self, blocks: DataFrame) -> DataFrame:
        # The driver knows every block of the table by its version, so a list of some is no more.
        return self.lake.read(self.layer, self.name, only_parts=[block for (block,) in blocks.collect()])

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """The stored rows; with ``near``, only blocks that hold its values of ``block_by`` are read."""
        if not self.lake.has(self.layer, self.name):
            return self.lake.spark.createDataFrame([], self.schema)
        if near is None or self.block_by is None:
            return self.lake.read(self.layer, self.name)
        return self._read_blocks(self._blocks_of(near))

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The stored rows with these keys."""
        if not self.lake.has(self.layer, self.name):
            return self.lake.spark.createDataFrame([], self.schema)
        stored = self.read() if self.block_by is None else self._read_blocks(self._blocks_near(keys))
        return stored.join(keys, self.keys, "left_semi")

    def replace(self, rows: DataFrame, batch_id: int) -> bool:
        """Publish ``rows`` as the whole table.  False if the batch was applied before."""
        if batch_id <= self.applied_batch():
            return False
        self._publish(rows, batch_id)
        return True

    def _publish(self, rows: DataFrame, batch_id: int, blocks: list[int] | None = None) -> None:
        rows, build = rows.select(*self.schema.fieldNames()), f"{BATCH_PREFIX}{batch_id}"
        if self.block_by is None:
            self.lake.publish(rows, self.layer, self.name, build=build, keep_for=self.keep_for)
            return
        self.lake.publish(rows.withColumn(BLOCK, self._block(self.block_by)), self.layer, self.name, build=build,
                          split=BLOCK, only_parts=blocks, keep_for=self.keep_for, block_size=self._block_size())

    def _remember_places(self, rows: DataFrame) -> None:
        places = rows.select(self._block(self.keys[0]).alias("key_range"), self._block(self.block_by).alias(BLOCK))
        if self.lake.has(self.layer, self.places):
            known = self.lake.read(self.layer, self.places)
            if places.join(known, ["key_range", BLOCK], "left_anti").isEmpty():
                return
            places = places.unionByName(known)
        self.lake.publish(places.distinct(), self.layer, self.places, keep_for=0)

    def _swap(self, rows: DataFrame, gone: DataFrame, batch_id: int) -> None:
        """Put ``rows`` in the place of those with the keys ``gone``."""
        exists = self.lake.has(self.layer, self.name)
        if exists and self.block_by:
            rows = rows.checkpoint()
        if self.places:
            self._remember_places(rows)
        if not exists:
            self._publish(rows, batch_id)
        elif self.block_by is None:
            self._publish(self.read().join(gone, self.keys, "left_anti").unionByName(rows), batch_id)
        else:
            touched = self._blocks_of(self.rows_of(gone)).unionByName(self._blocks_of(rows)).distinct()
            blocks = [block for (block,) in touched.collect()]
            kept = self.lake.read(self.layer, self.name, only_parts=blocks).join(gone, self.keys, "left_anti")
            self._publish(kept.unionByName(rows), batch_id, blocks)

    def upsert(self, rows: DataFrame, batch_id: int, remove: DataFrame | None = None) -> bool:
        """Replace the rows whose keys appear in ``remove`` (default: ``rows``) by ``rows``.

        Returns False (and writes nothing) when the batch was applied before.
        """
        if batch_id <= self.applied_batch():
            return False
        gone = (remove if remove is not None else rows).select(*self.keys).distinct()
        self._swap(rows.select(*self.schema.fieldNames()), gone, batch_id)
        return True

    def upsert_latest(self, rows: DataFrame, batch_id: int, version: str) -> bool:
        """Keep, per key, the row with the greatest ``version`` among stored and new rows.

        A grouped ``max_by`` picks the winner (a hash aggregate, no sort);
        ties on ``version`` go to the row with the greater content hash, so
        the outcome does not depend on arrival order.
        """
        if batch_id <= self.applied_batch():
            return False
        cols = self.schema.fieldNames()
        touched = rows.select(*self.keys).distinct()
        both = self.rows_of(touched).unionByName(rows.select(*cols))
        order = F.struct(F.col(version), F.xxhash64(*[F.col(c) for c in cols]))
        latest = (both.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__row"))
                  .select("__row.*"))
        self._swap(latest, touched, batch_id)
        return True


def run_available_now(stream: DataFrame, checkpoint: str,
                      apply: Callable[[DataFrame, int], None]) -> None:
    """Process everything that has arrived, one micro-batch at a time, then stop.

    Progress is checkpointed under ``checkpoint``; a restarted run resumes
    after the last committed batch, and ``apply`` is idempotent per batch
    id, so a batch interrupted after a partial write is simply replayed.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        # A file-stream batch can be re-read cheaply, so it is not cached.
        apply(spread(batch), batch_id)

    query = (stream.writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
