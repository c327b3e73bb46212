"""Check that table versions stay small on disk, since every refresh adds one per table."""


def test_stored_table_is_smaller_than_default_parquet(spark, store, tmp_path):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "format_string('%010d', id) AS order_number", "md5(string(id)) AS sk_demand"
    )
    df.write.parquet(str(tmp_path / "plain"))
    assert store.replace("shop.lines", df).count() == 50_000
    stored_bytes, baseline_bytes = (
        sum(file.stat().st_size for file in (tmp_path / folder).rglob("part-*"))
        for folder in ("store", "plain")
    )
    assert stored_bytes < 0.7 * baseline_bytes
