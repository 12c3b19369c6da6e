"""Publishing: whole overwrites after failures, keyed merges and the CSV round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credscore.operators.standing import STANDING, changed_standing, standing
from credscore.plans.history import UPSERT_CUTOFF, update_rating
from credscore.plans.rating import AS_OF, rating, run_rating
from credscore.presets import STANDARD
from credscore.sinks.csv_export import export_csv, read_csv_export
from credscore.sinks.tables import add_batch, compact, next_batch, overwrite_table, read_keyed, start_keyed
from credscore.sources.tables import Inputs

from oracle import rows_of


def test_rerun_after_a_failed_write_leaves_one_clean_table(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    out = str(tmp_path / "rating")
    expected = sorted(rows_of(rating(Inputs.from_folder(spark, folder), STANDARD, AS_OF)))
    stale = rating(Inputs.from_folder(spark, folder), STANDARD, "2020-01-01")
    overwrite_table(stale.unionByName(stale), out)
    failing = stale.withColumn("points", F.when(F.col("companynumber") > "5", F.raise_error("stopped")).otherwise(F.col("points")))
    with pytest.raises(Exception):
        overwrite_table(failing, out)
    got = run_rating(spark, folder, out, as_of=AS_OF)
    assert sorted(rows_of(got)) == expected
    got = run_rating(spark, folder, out, as_of=AS_OF)
    assert sorted(rows_of(got)) == expected


def test_batches_replace_their_keys_and_survive_a_stop(spark, tmp_path):
    path = str(tmp_path / "table")
    made = lambda rows: spark.createDataFrame(rows, "k string, v long")
    table = lambda: dict(rows_of(read_keyed(spark, path, made([]).schema, ["k"])))
    start_keyed(made([("OLD", 1)]), path)
    add_batch(made([("OLD", 2)]), path, 5)
    start_keyed(made([(f"K{i}", i) for i in range(200)]), path)
    expected = {f"K{i}": i for i in range(200)}
    assert table() == expected
    updates = made([("K1", 1000), ("K150", 1500), ("NEW", 7)])
    stopped = updates.repartition(3, "k").withColumn("v", F.when(F.col("k") == "NEW", F.raise_error("stopped")).otherwise(F.col("v")))
    with pytest.raises(Exception):
        add_batch(stopped, path, 1)
    (tmp_path / "table" / "table_batch=1").mkdir(exist_ok=True)
    overwrite_table(updates, str(tmp_path / "other"))
    part = next((tmp_path / "other").glob("part-*"))
    (tmp_path / "table" / "table_batch=1" / part.name).write_bytes(part.read_bytes())  # as a stop halfway leaves it
    assert table() == expected
    add_batch(updates, path, 1)
    expected |= {"K1": 1000, "K150": 1500, "NEW": 7}
    assert table() == expected
    add_batch(updates, path, 1)
    compact(spark, path, made([]).schema, ["k"])
    assert table() == expected and next_batch(spark, path) == 2
    add_batch(made([("K1", 1)]), path, 2)
    assert table() == expected | {"K1": 1}
    start_keyed(made([]), path)
    assert table() == {}


def test_export_with_another_header_is_refused(spark, tmp_path):
    export_csv(spark.createDataFrame([("a", "b")], "k string, w string"), str(tmp_path / "export"))
    with pytest.raises(Exception):
        read_csv_export(spark, str(tmp_path / "export"), ["k", "v"]).collect()


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # made-up values covering quotes, separators, line breaks, blanks, accents, empty text and NULL
    values = [("a", 'say "hi", then go'), ("b", "line one\nline two"), ("c", ""), ("d", None), ("e", "  padded  "),
              ("f", "Zürich"), ("g", ",")]
    df = spark.createDataFrame(values, "k string, v string")
    folder = str(tmp_path / "export")
    export_csv(df, folder)
    export_csv(df, folder)
    assert sorted(rows_of(read_csv_export(spark, folder, ["k", "v"])), key=lambda r: r[0]) == sorted(values)
    with open(next((tmp_path / "export").glob("part-*.csv"))) as f:
        assert f.readline() == "k,v\n"


def test_incremental_update_equals_a_new_rating(spark, data_root, tmp_path):
    inputs = Inputs.from_folder(spark, f"{data_root}/sf0.001")
    table = str(tmp_path / "rating")
    start_keyed(standing(inputs.received_until(UPSERT_CUTOFF), STANDARD, AS_OF), table)
    new = inputs.received_after(UPSERT_CUTOFF)
    update_rating(spark, new, table)
    expected = sorted(rows_of(rating(inputs, STANDARD, AS_OF)))
    got = read_keyed(spark, table, STANDING, ["companynumber"])
    assert sorted(rows_of(got.select("companynumber", "points"))) == expected
    again = changed_standing(got, new, STANDARD)  # the same filings once more change nothing
    assert again.count() == 0
    plan = again._jdf.queryExecution().executedPlan().toString()
    filings = [line for line in plan.splitlines() if "FileScan" in line and "_filings.parquet" in line]
    assert filings and all("GreaterThan(filed_at" in line for line in filings)
