"""The scheduled refresh: landing folders through bronze, silver and gold, then stop.

One run takes whatever has landed since the last run:

1. three bronze streams (one per entity) append the new files' lines;
2. three silver streams read the new bronze rows and merge them into
   ``dim_patients``, ``dim_providers`` (type 2) and ``fact_claims`` (type 1),
   and store events without key or sequence in ``quarantined_events``;
3. the four gold tables are recomputed from silver and overwritten.

Every stream runs with ``availableNow`` and a checkpoint under the lakehouse
folder, so the next run resumes where this one stopped, a run killed at any
point can simply be started again, and a run with nothing new changes nothing.
Runs are meant to be serialised (one writer at a time), as a scheduled job
with a single concurrent run is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.model import FEEDS_BY_ENTITY, PATIENTS, PROVIDERS
from tributary.plans import gold, silver
from tributary.plans.quality import refused_events
from tributary.sources.json_lines import RESCUED, hint_schema
from tributary.streaming.merge import BATCH, KeyedMerge
from tributary.streaming.silver_tables import scd1_merge, scd2_merge
from tributary.streaming.streams import (await_all, bronze_columns, bronze_schema, parquet_stream, start_bronze,
                                         start_merge_stream)

BRONZE = {"patients": "bronze_patients_cdc", "providers": "bronze_providers_cdc",
          "claims": "bronze_claims_cdc"}
SILVER = {"patients": "dim_patients", "providers": "dim_providers", "claims": "fact_claims"}
GOLD = ("gold_claim_kpis", "gold_claims_by_provider", "gold_patients_current",
        "gold_patient_insurance_changes")
#: Events that silver refuses, stored batch by batch in a folder for each entity.
QUARANTINE = "quarantined_events"
REFUSED_COLUMNS = "op string, event_ts timestamp, entity_key string, reason string, entity string"
TABLES = (*BRONZE.values(), *SILVER.values(), *GOLD)


@dataclass
class Lakehouse:
    """Tables and checkpoints of one deployment, under ``root``; files land under ``landing``.

    Each entity lands in ``<landing>/<entity>`` (any folder layout below it).
    """

    spark: SparkSession
    root: str
    landing: str
    buckets: int | None = None
    max_files_per_trigger: int | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def merge(self, entity: str) -> KeyedMerge:
        feed = FEEDS_BY_ENTITY[entity]
        path = self.path(SILVER[entity])
        if entity == "claims":
            return scd1_merge(self.spark, path, feed, self.buckets)
        return scd2_merge(self.spark, path, feed, self.buckets)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(conf).exists(hpath)

    # Layers --------------------------------------------------------------------

    def _bronze_schema(self, entity: str) -> StructType:
        return bronze_schema(self.spark, f"{self.landing}/{entity}", FEEDS_BY_ENTITY[entity], self.checkpoint(BRONZE[entity]))

    def run_bronze(self) -> None:
        queries = [start_bronze(self.spark, f"{self.landing}/{entity}", FEEDS_BY_ENTITY[entity],
                                self.path(table), self.checkpoint(table), self.max_files_per_trigger)
                   for entity, table in BRONZE.items()]
        await_all(queries)

    def _keep_refused(self, entity: str) -> Callable[[DataFrame, int], None]:
        def keep(batch: DataFrame, batch_id: int) -> None:
            refused = refused_events(batch, FEEDS_BY_ENTITY[entity]).drop("entity")
            (refused.withColumn(BATCH, F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(f"{self.path(QUARANTINE)}/entity={entity}"))
        return keep

    def run_silver(self) -> None:
        queries = []
        for entity, table in SILVER.items():
            bronze_path = self.path(BRONZE[entity])
            if not self._exists(bronze_path):
                continue
            source = parquet_stream(self.spark, bronze_path, self._bronze_schema(entity), self.max_files_per_trigger)
            queries.append(start_merge_stream(source, self.merge(entity), self.checkpoint(table),
                                              name=table, keep_refused=self._keep_refused(entity)))
        await_all(queries)

    def run_gold(self) -> None:
        fact = self.read("fact_claims")
        providers = self.read("dim_providers")
        patients = self.read("dim_patients")
        outputs = {
            "gold_claim_kpis": gold.claim_kpis_from(fact),
            "gold_claims_by_provider": gold.claims_by_provider_from(fact, providers),
            "gold_patients_current": gold.patients_current_from(patients),
            "gold_patient_insurance_changes": gold.patient_insurance_changes_from(patients),
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(self.path(name))

    def run(self) -> None:
        """One scheduled run: bronze, then silver, then gold."""
        self.run_bronze()
        self.run_silver()
        self.run_gold()

    # Reading ------------------------------------------------------------------

    def _empty_feed(self, entity: str) -> DataFrame:
        feed = FEEDS_BY_ENTITY[entity]
        schema = hint_schema(feed.hints).add(RESCUED, "string")
        return self.spark.createDataFrame([], schema).select(
            *bronze_columns(schema.fieldNames(), feed))

    def read(self, table: str) -> DataFrame:
        """A table of this lakehouse as it stands (empty with its schema if never written)."""
        if table in SILVER.values():
            entity = next(e for e, t in SILVER.items() if t == table)
            merge = self.merge(entity)
            if merge.generation():
                return merge.read()
            empty = self._empty_feed(entity)
            if entity == "claims":
                return silver.fact_claims_from(empty)
            return silver.scd2(empty, PATIENTS if entity == "patients" else PROVIDERS)
        path = self.path(table)
        if table == QUARANTINE:
            if not self._exists(path):
                return self.spark.createDataFrame([], REFUSED_COLUMNS)
            return self.spark.read.schema(f"{REFUSED_COLUMNS}, {BATCH} long").parquet(path).drop(BATCH)
        if table in BRONZE.values():
            entity = next(e for e, t in BRONZE.items() if t == table)
            if not self._exists(path):
                return self._empty_feed(entity)
            return self.spark.read.schema(self._bronze_schema(entity)).parquet(path)
        if self._exists(path):
            return self.spark.read.parquet(path)
        raise FileNotFoundError(path)

    def counts(self) -> DataFrame:
        """table_name, row_count of all ten tables."""
        parts = [self.read(t).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(t).alias("table_name"), "row_count") for t in TABLES]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

