"""Command line: run one job over a folder of tables and write its outputs.

    python -m smallarea index --tables <dir> --out <dir>
    python -m smallarea index-files --postal <dir> --index <dir> --population <csv> --out <dir>
    spark-submit --py-files smallarea.zip smallarea/__main__.py crosswalk --tables <dir> --out <dir>

The jobs named ``-files`` start from workbooks and CSV files as they are published. Each job writes under ``--out`` and prints its reports as one JSON document.
The Spark session comes from the environment (``spark-submit`` settings or
``SparkSession.builder`` defaults).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from smallarea.plans import analysis, census, crosswalk, index, landed, projection
from smallarea.sources.files import write_parquet
from smallarea.sources.tables import read_table


def _path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def run_crosswalk(spark: SparkSession, tables: str, out: str) -> dict:
    postal = read_table(spark, tables, "postal_codes")
    result = crosswalk.run_crosswalk_job(postal, read_table(spark, tables, "catchment_zones"), _path(out, "crosswalk_csv"))
    crosswalk.run_quarantine_job(postal, _path(out, "unlinked_postal_rows"))
    return {"crosswalk": result.crosswalk_path, "summary": result.summary, "preview": result.preview}


def run_index(spark: SparkSession, tables: str, out: str) -> dict:
    result = index.run_index_job(index.IndexInputs.load(spark, tables), _path(out, "distributions"), _path(out, "comparison_csv"))
    return {"distributions": result.distributions_path, "comparison": result.comparison_path, "reports": result.reports}


def run_projection(spark: SparkSession, tables: str, out: str) -> dict:
    names = ("pop_projection", "base_population", "control_totals", "health_regions")
    result = projection.run_projection_job(*[read_table(spark, tables, n) for n in names], _path(out, "projected_csv"))
    return {"projected": result.output_path, "rollup": result.rollup}


def run_census(spark: SparkSession, tables: str, out: str) -> dict:
    profile = read_table(spark, tables, "census_profile")
    catalog = read_table(spark, tables, "census_variables")
    pulled = census.run_census_pull_job(profile, read_table(spark, tables, "requested_areas"), catalog, _path(out, "census_pull_csv"))
    base = census.run_census_to_base_job(profile, catalog, _path(out, "base_population"), _path(out, "area_population"))
    return {"census_pull": pulled, "base": base.base_path, "population": base.population_path}


def run_raking(spark: SparkSession, tables: str, out: str) -> dict:
    result = analysis.run_raking(spark, tables)
    write_parquet(result.raked, _path(out, "raked_base_population"))
    return {"rounds": result.rounds, "max_error": result.max_error, "margins": result.margins}


def run_imputation(spark: SparkSession, tables: str, out: str) -> dict:
    result = analysis.run_imputation(spark, tables)
    write_parquet(result.predictions, _path(out, "imputed_dependency"))
    return {"held_out_accuracy": result.accuracy, "most_frequent_quintile_share": result.baseline}


def run_index_files(spark: SparkSession, postal: str, index: str, index_sheet: str | int, population: str, out: str) -> dict:
    written = {"crosswalk": _path(out, "crosswalk_csv"), "comparison": _path(out, "comparison_csv")}
    landed.run_index_from_files(spark, postal, index, index_sheet, population, *written.values())
    return written


def run_projection_files(spark: SparkSession, projection: str, base: str, tables: str, out: str) -> dict:
    lookups = [read_table(spark, tables, name) for name in ("control_totals", "health_regions")]
    path, rollup = landed.run_projection_from_files(spark, projection, base, *lookups, _path(out, "projected_csv"))
    return {"projected": path, "rollup": rollup}


TABLES = {"tables": "folder holding <table>.parquet inputs"}
JOBS = {
    "crosswalk": (run_crosswalk, TABLES),
    "index": (run_index, TABLES),
    "projection": (run_projection, TABLES),
    "census": (run_census, TABLES),
    "raking": (run_raking, TABLES),
    "imputation": (run_imputation, TABLES),
    "index-files": (
        run_index_files,
        {
            "postal": "folder of postal-code workbooks, with the links on the first sheet",
            "index": "folder of workbooks with the deprivation index",
            "index-sheet": "name or number of the sheet that holds the index",
            "population": "CSV file of area populations",
        },
    ),
    "projection-files": (
        run_projection_files,
        {"projection": "folder of projection workbooks", "base": "folder of base population workbooks"} | TABLES,
    ),
}
DEFAULTS = {"index-sheet": "1"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="smallarea", description="Run a small-area population job.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, (_, inputs) in sorted(JOBS.items()):
        job = jobs.add_parser(name)
        for option, meaning in inputs.items():
            job.add_argument(f"--{option}", required=option not in DEFAULTS, default=DEFAULTS.get(option), help=meaning)
        job.add_argument("--out", required=True, help="folder the job writes under")
        job.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = vars(parser.parse_args(argv))
    name, ui = args.pop("job"), args.pop("ui")
    if args.get("index_sheet", "").isdigit():
        args["index_sheet"] = int(args["index_sheet"])
    builder = SparkSession.builder.appName(f"smallarea-{name}")
    spark = builder.config("spark.ui.enabled", "true" if ui else "false").getOrCreate()
    report = JOBS[name][0](spark, **args)
    json.dump(report, sys.stdout, default=str, indent=2)
    sys.stdout.write("\n")
    return 0


if __name__ == "__main__":
    sys.exit(main())
