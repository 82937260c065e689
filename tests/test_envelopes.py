"""Change envelopes whose row image is on one side only."""

from __future__ import annotations

from tributary.sources.envelopes import flatten_envelopes


def test_either_image_serves_where_the_other_is_missing(spark):
    image = "struct<id: string>"
    rows = [("d", ("a",), None), ("d", None, ("b",)), ("u", ("old",), ("c",)), ("u", ("d",), None)]  # made up
    envelopes = spark.createDataFrame([(*r, (1_000_000, None, n)) for n, r in enumerate(rows)],
                                      f"op string, before {image}, after {image}, source struct<ts_us: bigint, ts_ms: bigint, lsn: bigint>")
    flat = flatten_envelopes(envelopes, ["id"]).orderBy("_source_lsn").collect()
    assert [r.id for r in flat] == ["a", "b", "c", "d"]
