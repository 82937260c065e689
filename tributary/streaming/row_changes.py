"""A feed of the row changes that each batch makes to a latest-state table.

Downstream tables follow the feed instead of rereading the table: applying the
changes of all batches in order to an empty table gives the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators import changes
from tributary.operators.joins import likely_matches
from tributary.sources.small_files import read_text, write_text
from tributary.streaming.merge import LatestStateMerge


@dataclass
class RowChanges:
    """Changes to the table of ``merge``, stored under ``path`` in a folder for each batch.

    A batch's changes are stored before it is merged.  Once they are complete
    they stay as they are: a retried batch may find the table merged in part.
    """

    merge: LatestStateMerge
    path: str

    def extend(self, batch: DataFrame, batch_id: int) -> None:
        """Store the net changes that a batch of events is about to make."""
        folder = f"{self.path}/batch={int(batch_id)}"
        if read_text(self.merge.spark, f"{folder}/_complete") is None:
            self._of(batch).write.mode("overwrite").parquet(folder)
            write_text(self.merge.spark, f"{folder}/_complete", "")

    def _of(self, batch: DataFrame) -> DataFrame:
        """Only keys in the batch can change, each by the later of its stored and its new winning event.

        Stored events of other keys are left out before the shuffle, so it grows with the batch and not with the table.
        """
        m = self.merge
        event = F.struct(m.seq, changes.DELETE, *m.payload)
        events = changes.prepare_events(batch, m.keys, m.seq, m.payload)
        new = events.select(*m.keys, event.alias("new"))
        both = new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
        if m.generation():
            old = likely_matches(m.read_log(), events, m.keys).select(*m.keys, event.alias("old"))
            both = both.unionByName(old, allowMissingColumns=True)
        both = both.groupBy(*m.keys).agg(F.max("old").alias("old"), F.max("new").alias("new")).where("new IS NOT NULL")
        both = both.select(*m.keys, F.when(~F.col("old.is_delete"), F.col("old")).alias("old"), F.greatest("old", "new").alias("new"))
        both = both.withColumn("new", F.when(~F.col("new.is_delete"), F.col("new")))
        old, new = F.col("old"), F.col("new")

        def change(name: str, row: F.Column) -> F.Column:
            return F.struct(F.lit(name).alias("change"), row.alias("row"))

        rows = (F.when(old.isNull(), F.array(change("insert", new)))
                .when(new.isNull(), F.array(change("delete", old)))
                .otherwise(F.array(change("update_before", old), change("update_after", new))))
        return (both.where(~old.eqNullSafe(new)).select(*m.keys, F.inline(rows))
                .select("change", *[c if c in m.keys else F.col(f"row.{c}").alias(c) for c in m.columns]))

    def read(self) -> DataFrame:
        """All changes so far, with their ``batch``."""
        return self.merge.spark.read.parquet(self.path)

    def of_batch(self, batch_id: int) -> DataFrame:
        """The changes that one batch made."""
        return self.merge.spark.read.parquet(f"{self.path}/batch={int(batch_id)}")
