"""Withdrawn deliveries, erased keys and published names, against the tables without them."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, duck_rows, spark_rows
from tributary.model import PATIENTS
from tributary.plans import corrections, silver
from tributary.plans.sql import reference_sql
from tributary.session import scratch_dir
from tributary.sources.tables import feed_with_wave, read_table
from tributary.streaming.corrections import ErasableFeed, withdraw
from tributary.streaming.publish import PUBLISHED, column_profile, publish
from tributary.streaming.refresh import Lakehouse
from tributary.streaming.silver_tables import scd2_merge

TABLES = {"patients": "dim_patients", "providers": "dim_providers", "claims": "fact_claims"}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_withdrawn_wave_changes_what_the_tables_without_it_show(spark, request, which):
    root = request.getfixturevalue(which)
    found = {(r.entity, r.entity_key): r.change for r in corrections.withdraw_delivery_wave(spark, root, wave=12).collect()}
    rows = {}
    for side, keep in (("before", "true"), ("after", "_file_id NOT IN (SELECT file_id FROM gone)")):
        con = duck(root)
        con.execute("CREATE TABLE gone AS SELECT file_id FROM deliveries WHERE wave = 12")
        for entity, table in TABLES.items():
            con.execute(f"CREATE OR REPLACE VIEW {entity}_cdc AS SELECT * FROM read_parquet('{root}/{entity}_cdc.parquet') WHERE {keep}")
            for row in con.execute(reference_sql(table)).fetchall():
                rows.setdefault((entity, row[0]), {"before": set(), "after": set()})[side].add(row)
    expected = {key: "removed" if not r["after"] else "restored" if not r["before"] else "changed"
                for key, r in rows.items() if r["before"] != r["after"]}
    assert found == expected and found


def test_delivering_a_withdrawn_wave_again_restores_the_table(spark, sf_small):
    work = scratch_dir(spark, "test_withdraw")
    merge, raw = scd2_merge(spark, f"{work}/dim", PATIENTS), feed_with_wave(spark, sf_small, PATIENTS)
    merge.apply(raw, 0)
    assert withdraw(merge, raw, F.col("wave") == 3, f"{work}/w").count() > 0
    assert_same(spark_rows(merge.read()), spark_rows(silver.dim_patients_from(raw.where("wave <> 3"))))
    merge.apply(raw.where("wave = 3"), 3)
    assert_same(spark_rows(merge.read()), spark_rows(silver.dim_patients_from(raw)))


def test_erased_patients_stay_out_until_created_again(spark, sf_small):
    work = scratch_dir(spark, "test_erase")
    raw = read_table(spark, sf_small, "patients_cdc").withColumn("event_ts", F.col("event_ts").cast("timestamp"))
    patients = ErasableFeed(scd2_merge(spark, f"{work}/dim", PATIENTS), PATIENTS, f"{work}/patients")
    patients.take(raw, 0)
    erased = {r.patient_id: r.deleted_at for r in patients.erase_deleted().collect()}
    assert erased and patients.erase_deleted().isEmpty()
    others = raw.where(~F.coalesce(F.col("patient_id").isin(*erased), F.lit(False)))
    assert_same(spark_rows(patients.merge.read()), spark_rows(silver.dim_patients_from(others)))
    patients.take(raw, 1)  # all sent again
    assert_same(spark_rows(patients.merge.read()), spark_rows(silver.dim_patients_from(others)))
    stored = b"".join(p.read_bytes() for p in Path(work).rglob("*.parquet") if "receipts" not in str(p))
    back = sorted(erased)[0]
    assert back.encode() not in stored
    again = raw.where(F.col("patient_id") == back).limit(1).withColumns(
        {"op": F.lit("c"), "event_ts": F.lit(erased[back] + dt.timedelta(days=1)).cast("timestamp")})
    patients.take(again, 2)
    assert patients.merge.read().where(F.col("patient_id") == back).count() == 1


def test_published_tables_are_plain_files_with_the_same_rows(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"), str(tmp_path / "landing"))
    folder = tmp_path / "landing" / "patients"
    folder.mkdir(parents=True)
    event = '{{"op": "{}", "event_ts": "2023-05-0{}T10:00:00Z", "patient_id": "{}", "status": "{}"}}\n'  # made up
    (folder / "a.json").write_text(event.format("c", 1, "P1", "active") + event.format("c", 1, "P2", "active") + '{"op": "u"}\n')
    lake.run()
    publish(lake, "published_once")
    files = set((tmp_path / "lake").rglob("*.parquet"))
    publish(lake, "published_once")
    assert set((tmp_path / "lake").rglob("*.parquet")) == files
    (folder / "b.json").write_text(event.format("d", 2, "P1", "inactive") + event.format("u", 3, "P2", "suspended"))
    lake.run()
    assert spark.table("published_once.dim_patients").count() == 2  # still the earlier snapshot
    publish(lake, "published_once")
    for table in PUBLISHED[3:-2]:
        location = spark.sql(f"DESCRIBE EXTENDED published_once.{table}").where("col_name = 'Location'").first().data_type
        plain = duckdb.connect()
        plain.execute("SET TimeZone = 'UTC'")
        assert_same(duck_rows(plain, f"SELECT * FROM read_parquet('{location.removeprefix('file:')}/*.parquet')"), spark_rows(lake.read(table)))
    profile = {(r.table_name, r.column_name): (r.data_type, r.row_count, r.null_count) for r in column_profile(spark, "published_once").collect()}
    assert profile["dim_patients", "__END_AT"] == ("timestamp", 3, 1) and profile["quarantined_events", "entity_key"] == ("string", 1, 1)
    assert profile["fact_claims", "claim_id"] == ("string", 0, 0) and len({t for t, _ in profile}) == 12
    spark.sql("DROP DATABASE published_once CASCADE")
