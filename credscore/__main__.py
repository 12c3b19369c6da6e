"""Command line: rate the companies of a folder of input tables and publish the rating table.

    python -m credscore --input /data/filings --output /data/ratings/final_rating [--as-of 2026-01-01] [--parity]

The session comes from ``spark-submit`` or the environment, with the web UI off; the scoring date
defaults to today.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from credscore.plans.rating import run_rating


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="credscore", description="Rate registered companies.")
    parser.add_argument("--input", required=True, help="folder holding the register and both filing tables")
    parser.add_argument("--output", required=True, help="rating table to overwrite")
    parser.add_argument("--as-of", default=None, help="scoring date (yyyy-mm-dd), default today")
    parser.add_argument("--parity", action="store_true", help="rate as the original job behaved")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("credscore").config("spark.ui.enabled", "false").getOrCreate()
    rated = run_rating(spark, args.input, args.output, as_of=args.as_of, parity=args.parity)
    print(f"rated {rated.count()} companies into {args.output}")


if __name__ == "__main__":
    main()
