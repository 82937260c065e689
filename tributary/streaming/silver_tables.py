"""The claims model's silver tables as keyed merges, plus incrementally kept status KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.scalars import money
from tributary.model import CLAIMS, PATIENTS, PROVIDERS, Feed
from tributary.streaming.merge import KeyedMerge, LatestStateMerge, scd1_fold, scd2_fold
from tributary.streaming.row_changes import RowChanges

SCD2_COLUMNS = ("__START_AT", "__END_AT")


def scd1_merge(spark: SparkSession, path: str, feed: Feed, buckets: int | None = None) -> KeyedMerge:
    """Latest state folded batch by batch into the stored state (see LatestStateMerge)."""
    return LatestStateMerge(spark, path, [feed.key], feed.seq, feed.payload, fold=None,
                            buckets=buckets, columns=[feed.key, feed.seq, *feed.payload])


def scd2_merge(spark: SparkSession, path: str, feed: Feed, buckets: int | None = None) -> KeyedMerge:
    columns = [feed.key, *feed.payload, feed.seq, *SCD2_COLUMNS]
    return KeyedMerge(spark, path, [feed.key], feed.seq, feed.payload,
                      scd2_fold([feed.key], feed.seq, feed.payload, feed.tracked, columns), buckets)


def event_log(spark: SparkSession, path: str, feed: Feed) -> KeyedMerge:
    """A latest-state merge that retains every event, not only each batch's winners."""
    columns = [feed.key, feed.seq, *feed.payload]
    return KeyedMerge(spark, path, [feed.key], feed.seq, feed.payload, scd1_fold([feed.key], feed.seq, feed.payload, columns))


def fact_claims_merge(spark: SparkSession, path: str, buckets: int | None = None) -> KeyedMerge:
    return scd1_merge(spark, path, CLAIMS, buckets)


def dim_patients_merge(spark: SparkSession, path: str, buckets: int | None = None) -> KeyedMerge:
    return scd2_merge(spark, path, PATIENTS, buckets)


def dim_providers_merge(spark: SparkSession, path: str, buckets: int | None = None) -> KeyedMerge:
    return scd2_merge(spark, path, PROVIDERS, buckets)


class StatusKpis:
    """Status KPIs kept current from the row changes of a claims table.

    Each batch adds one row per status: how much the count and the unrounded
    sums grow or shrink by the rows it changes.  The KPIs are the totals of
    these rows, so neither a batch nor the KPIs read the claims again.  Amounts
    that are no finite number are counted apart, as a sum could not lose them again.
    """

    AMOUNTS = ("billed_amount", "paid_amount")
    ODD = {"inf": "Infinity", "neg": "-Infinity", "nan": "NaN"}

    def __init__(self, changes: RowChanges, path: str):
        self.changes = changes
        self.path = path

    def extend(self, batch_id: int) -> None:
        """Take in the changes of a batch; doing so again changes nothing."""
        sign = F.when(F.col("change").isin("insert", "update_after"), 1).otherwise(-1)
        sums = {"n": F.sum(sign)}
        for amount in self.AMOUNTS:
            value = F.col(amount)
            odd = value.isin(*[float(v) for v in self.ODD.values()])
            sums[f"{amount}_n"] = F.sum(F.when(value.isNotNull(), sign))
            sums[amount] = F.sum(F.when(~odd, value * sign))
            sums |= {f"{amount}_{name}": F.sum(F.when(value == float(v), sign)) for name, v in self.ODD.items()}
        (self.changes.of_batch(batch_id).groupBy("claim_status").agg(*[F.coalesce(c, F.lit(0)).alias(name) for name, c in sums.items()])
         .coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch={int(batch_id)}"))

    def _total(self, amount: str) -> Column:
        """The sum of the amounts that are left: null if there are none, and as addition has it if some are not finite."""
        inf, neg, nan = (F.col(f"{amount}_{name}") > 0 for name in self.ODD)
        return (F.when(F.col(f"{amount}_n") == 0, None).when(nan | inf & neg, float("nan"))
                .when(inf, float("inf")).when(neg, float("-inf")).otherwise(F.col(amount)))

    def kpis(self) -> DataFrame:
        """gold_claim_kpis as of the last batch taken in."""
        parts = self.changes.merge.spark.read.parquet(self.path).drop("batch")
        totals = parts.groupBy("claim_status").agg(*[F.sum(c).alias(c) for c in parts.columns if c != "claim_status"]).where("n > 0")
        billed, paid = (self._total(amount) for amount in self.AMOUNTS)
        return totals.select(
            "claim_status", F.col("n").cast("long").alias("claim_count"), money(billed).alias("total_billed"), money(paid).alias("total_paid"),
            money(F.try_divide(billed, F.col("billed_amount_n").cast("double"))).alias("avg_billed"))
