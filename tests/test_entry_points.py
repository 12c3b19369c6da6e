"""The command-line job and the SQL extraction source."""

from __future__ import annotations

from credscore.__main__ import main
from credscore.plans.rating import AS_OF, rating
from credscore.presets import PARITY
from credscore.sources.tables import Inputs
from credscore.sources.warehouse import run_extraction

from oracle import rows_of


def test_command_line_publishes_the_parity_rating(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    out = str(tmp_path / "rating")
    main(["--input", folder, "--output", out, "--as-of", AS_OF, "--parity"])
    expected = rating(Inputs.from_folder(spark, folder), PARITY, AS_OF, ties=True)
    assert sorted(rows_of(spark.read.parquet(out))) == sorted(rows_of(expected))


def test_extraction_runs_a_configured_query(spark, data_root):
    inputs = Inputs.from_folder(spark, f"{data_root}/sf0.001")
    query = "SELECT count(DISTINCT companynumber) AS companies FROM {register}"
    got = run_extraction(spark, inputs.register, inputs.micro, inputs.other, query).first()[0]
    assert got == inputs.register.select("companynumber").distinct().count()
