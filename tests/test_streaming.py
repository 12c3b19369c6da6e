"""Streams over filings split into many files, in shuffled order, stopped and resumed."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from credscore.plans.filings import latest_filing
from credscore.plans.quality import amount_quarantine
from credscore.plans.rating import AS_OF, rating
from credscore.presets import STANDARD
from credscore.schemas import MICRO_TABLE
from credscore.sinks.tables import read_keyed
from credscore.sources.tables import Inputs
from credscore.streaming import keep_latest_filing, keep_quarantine, keep_rating
from credscore.streaming.jobs import QUARANTINE, QUARANTINE_KEYS, RATING

from oracle import rows_of


def split_files(df, folder: str, parts: int, seed: int) -> None:
    """Write ``df`` as ``parts`` files in shuffled order, repeated rows included."""
    (df.unionByName(df.limit(50)).orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(folder))


def files_in(folder: str) -> list[str]:
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_latest_filing_stream_survives_a_restart(spark, data_root, tmp_path):
    inputs = Inputs.from_folder(spark, f"{data_root}/odd")
    arriving = str(tmp_path / "arriving")
    split_files(inputs.micro, str(tmp_path / "all"), 6, 3)
    os.makedirs(arriving)
    names = files_in(str(tmp_path / "all"))
    for n in names[:3]:
        shutil.copy(tmp_path / "all" / n, os.path.join(arriving, n))
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    keep_latest_filing(spark, arriving, out, progress, files_per_batch=1)
    for n in names[3:]:
        shutil.copy(tmp_path / "all" / n, os.path.join(arriving, n))
    keep_latest_filing(spark, arriving, out, progress, files_per_batch=2)
    expected = latest_filing(inputs.micro, MICRO_TABLE)
    got = read_keyed(spark, out, expected.schema, ["registrationnumber"])
    assert sorted(rows_of(got)) == sorted(rows_of(expected))


def test_rating_stream_equals_batch_rating(spark, data_root, tmp_path):
    inputs = Inputs.from_folder(spark, f"{data_root}/odd")
    split_files(inputs.micro, str(tmp_path / "micro"), 4, 1)
    split_files(inputs.other, str(tmp_path / "other"), 3, 2)
    out = str(tmp_path / "rating")
    keep_rating(spark, inputs.register, str(tmp_path / "micro"), str(tmp_path / "other"), out,
                str(tmp_path / "progress"), as_of=AS_OF, files_per_batch=1)
    expected = rating(inputs, STANDARD, AS_OF)
    assert sorted(rows_of(read_keyed(spark, out, RATING, ["companynumber"]))) == sorted(rows_of(expected))


def test_quarantine_stream_holds_each_amount_once(spark, data_root, tmp_path):
    inputs = Inputs.from_folder(spark, f"{data_root}/odd")
    split_files(inputs.micro, str(tmp_path / "micro"), 3, 4)
    split_files(inputs.other, str(tmp_path / "other"), 2, 5)
    out, progress = str(tmp_path / "quarantine"), str(tmp_path / "progress")
    keep_quarantine(spark, str(tmp_path / "micro"), str(tmp_path / "other"), out, progress, files_per_batch=1)
    keep_quarantine(spark, str(tmp_path / "micro"), str(tmp_path / "other"), out, progress, files_per_batch=1)
    got = read_keyed(spark, out, QUARANTINE, QUARANTINE_KEYS)
    assert sorted(rows_of(got)) == sorted(rows_of(amount_quarantine(inputs).select(*got.columns)))


def test_rating_stream_resumes_from_saved_progress(spark, data_root, tmp_path):
    inputs = Inputs.from_folder(spark, f"{data_root}/odd")
    split_files(inputs.micro, str(tmp_path / "all_micro"), 4, 8)
    split_files(inputs.other, str(tmp_path / "all_other"), 2, 9)
    micro, other = tmp_path / "micro", tmp_path / "other"
    os.makedirs(micro)
    os.makedirs(other)
    micro_files, other_files = files_in(str(tmp_path / "all_micro")), files_in(str(tmp_path / "all_other"))
    for n in micro_files[:2]:
        shutil.copy(tmp_path / "all_micro" / n, micro / n)
    out, progress = str(tmp_path / "rating"), str(tmp_path / "progress")
    keep_rating(spark, inputs.register, str(micro), str(other), out, progress, as_of=AS_OF, files_per_batch=1)
    for n in micro_files[2:]:
        shutil.copy(tmp_path / "all_micro" / n, micro / n)
    for n in other_files:
        shutil.copy(tmp_path / "all_other" / n, other / n)
    keep_rating(spark, inputs.register, str(micro), str(other), out, progress, as_of=AS_OF, files_per_batch=1)
    assert sorted(rows_of(read_keyed(spark, out, RATING, ["companynumber"]))) == sorted(rows_of(rating(inputs, STANDARD, AS_OF)))
