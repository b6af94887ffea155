"""Keep silver, its skill tags and the frequency mart current from the
stream of bronze rows.

Silver starts from a base version (a full refresh) whose high watermark
``W`` is fixed for the life of the stream.  Bronze rows after ``W`` are
folded, micro-batch by micro-batch, into a table holding the newest such
row per vacancy id.  Silver is then the base with every id of that table
upserted by the incremental rule (the newest row, when active, replaces the
base row; otherwise the base row stays), so the result is the same as one
incremental run over all rows, whatever the order and batch boundaries.

Replay safety: the newest-row table after batch ``b`` is written as a new
version under ``batch=<b>`` and built from the newest table of an earlier
batch, and taking the newest row is idempotent, so a replayed micro-batch
writes the same tables again.  Only the ids of a micro-batch are retagged;
the other tags are carried over from the previous tagged version.

Every table is a Parquet version rewritten per micro-batch; the rewrite of
silver grows with silver (one row per vacancy), not with bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from talentlake.operators import marts as M
from talentlake.operators import silver as S
from talentlake.operators import tagging
from talentlake.plans import marts as PM
from talentlake.plans.layout import Layout
from talentlake.plans.refresh import TAGGED_ATTRIBUTES
from talentlake.schemas import BRONZE_COLUMNS, BRONZE_TYPED, SILVER_COLUMNS
from talentlake.sources import bronze as B
from talentlake.sources import storage

BRONZE_STREAM_SCHEMA = T.StructType(
    [T.StructField(c, BRONZE_TYPED.get(c, T.StringType())) for c in BRONZE_COLUMNS]
    + [T.StructField(B.PARTITION_COLUMN, T.DateType())]
)


def bronze_stream(spark: SparkSession, bronze_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze rows as a stream of the files appended to the bronze folder."""
    reader = spark.readStream.schema(BRONZE_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(bronze_path).drop(B.PARTITION_COLUMN)


class SilverStream:
    """The tables of one streamed silver under ``layout``."""

    def __init__(self, spark: SparkSession, layout: Layout, dictionary: DataFrame):
        self.spark = spark
        self.layout = layout
        self.dictionary = dictionary
        self.base_path = f"{layout.root.rstrip('/')}/silver/_stream_base"
        self.newest_path = f"{layout.root.rstrip('/')}/silver/_stream_newest"

    def start_from(self, silver: DataFrame) -> None:
        """Fix ``silver`` as the base and write the first tags and mart."""
        base = storage.replace_table(self.spark, silver.select(*SILVER_COLUMNS), self.base_path)
        storage.replace_table(self.spark, base, self.layout.silver)
        tagged = tagging.tag(base, self.dictionary, keep=TAGGED_ATTRIBUTES)
        tagged = storage.replace_table(self.spark, tagged, self.layout.tagged)
        storage.write_version(tagged.select("vacancy_id", "skills"), self.layout.tags)
        PM.write_mart(self.spark, M.skill_frequency(tagged), self.layout.gold, PM.FREQUENCY)

    @property
    def base(self) -> DataFrame:
        return storage.read_latest(self.spark, self.base_path)

    def watermark(self) -> int | None:
        return S.watermark_value(self.base)

    def _newest_before(self, batch_id: int) -> DataFrame | None:
        done = []
        for name in storage.list_names(self.spark, self.newest_path):
            if name.startswith("batch=") and int(name[6:]) < batch_id:
                if storage.latest_version(self.spark, f"{self.newest_path}/{name}"):
                    done.append(name)
        if not done:
            return None
        return storage.read_latest(self.spark, f"{self.newest_path}/{max(done)}")

    def upsert(self, batch: DataFrame, batch_id: int, watermark: int | None) -> DataFrame | None:
        """Fold one micro-batch of bronze rows; returns the new silver, or
        None when no row of the batch is after the watermark (nothing
        changes, so nothing is written)."""
        rows = S.newer_than(batch.select(*BRONZE_COLUMNS), watermark)
        if rows.limit(1).count() == 0:
            return None
        previous = self._newest_before(batch_id)
        pool = rows if previous is None else previous.select(*BRONZE_COLUMNS).unionByName(rows)
        newest = storage.replace_table(
            self.spark, S.latest_per_key(pool), f"{self.newest_path}/batch={batch_id:012d}"
        )
        silver = S.refresh_incremental(self.base, newest, watermark)
        written = storage.replace_table(self.spark, silver.select(*SILVER_COLUMNS), self.layout.silver)
        self._retag(written, rows.select(F.col("id").cast("string").alias("vacancy_id")).distinct())
        return written

    def _retag(self, silver: DataFrame, changed: DataFrame) -> None:
        previous = storage.read_latest(self.spark, self.layout.tagged)
        retagged = tagging.retag_changed(previous, silver, changed, self.dictionary, keep=TAGGED_ATTRIBUTES)
        tagged = storage.replace_table(self.spark, retagged, self.layout.tagged)
        storage.write_version(tagged.select("vacancy_id", "skills"), self.layout.tags)
        PM.write_mart(self.spark, M.skill_frequency(tagged), self.layout.gold, PM.FREQUENCY)

    def frequency(self) -> DataFrame:
        return PM.read_mart(self.spark, self.layout.gold, PM.FREQUENCY)

    def start(self, stream: DataFrame, name: str = "silver_upsert", trigger: dict | None = None) -> StreamingQuery:
        """Run the upsert for every micro-batch of ``stream`` (bronze rows)."""
        watermark = self.watermark()

        def fold(batch: DataFrame, batch_id: int) -> None:
            self.upsert(batch, batch_id, watermark)

        writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", self.layout.checkpoint(name))
        return writer.trigger(**(trigger or {"availableNow": True})).start()
