"""The rating job on tables addressed by name."""

from __future__ import annotations

import pytest

from credscore.plans.rating import AS_OF, final_rating, rate_named_tables

from oracle import rows_of


def test_the_named_rating_table_is_replaced_as_a_whole(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    names = ["register_in", "micro_in", "other_in"]
    for name, table in zip(names, ("company_register", "micro_filings", "other_filings")):
        spark.read.parquet(f"{folder}/{table}.parquet").createOrReplaceTempView(name)
    location = str(tmp_path / "rated")
    spark.range(3).write.option("path", location).saveAsTable("rated")
    try:
        with pytest.raises(Exception):
            rate_named_tables(spark, "no_such_table", *names[1:], "rated", AS_OF)
        assert spark.table("rated").count() == 3
        expected = sorted(rows_of(final_rating(spark, folder)))
        for _ in range(2):
            assert sorted(rows_of(rate_named_tables(spark, *names, "rated", AS_OF, location))) == expected
    finally:
        spark.sql("DROP TABLE IF EXISTS rated")
