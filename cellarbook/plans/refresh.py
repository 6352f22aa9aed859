"""Reports rebuilt from the stored fact table alone, switched over all at once.

Every run writes its reports into a folder of its own. A small file names the folder that is current; it is
replaced in one step after the last report is complete, so readers always find one whole set.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook import jobs
from cellarbook.operators import inventory, reports
from cellarbook.plans.publish import file_system, publish_csv_report, publish_parquet
from cellarbook.session import prepare_session, run_dir

#: Each report with its builder, the order of its rows and the column its control total adds up.
STORE_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str], str]] = {
    "volume_leaders_quarterly": (reports.volume_leaders_quarterly, ["code", "year", "quarter", "region_name"], "volume"),
    "volume_leaders_yearly": (reports.volume_leaders_yearly, ["code", "year", "region_name"], "volume"),
    "top_brands_first_21_weeks": (reports.top_brands, ["brand_name"], "total_profit"),
    "net_inventory": (inventory.net_inventory, ["code"], "total"),
}
CURRENT = "CURRENT"


def _switch(spark: SparkSession, out: str, version: str) -> None:
    """Make ``version`` the current set of reports under ``out``, in one step."""
    fs, written = file_system(spark, f"{out}/{CURRENT}-{version}")
    stream = fs.create(written)
    stream.write(bytearray(version.encode()))
    stream.close()
    _, target = file_system(spark, f"{out}/{CURRENT}")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(written), fs.makeQualified(target), options)


def current_report(spark: SparkSession, out: str, name: str) -> str:
    """The folder that holds the current version of report ``name`` under ``out``."""
    return f"{out}/versions/{spark.read.text(f'{out}/{CURRENT}').first()[0]}/{name}"


def refresh_reports(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Write every report from the fact table at ``store`` as CSV under ``out``; return their control totals.

    Returns report, row_count and control_total, taken from the files as written: the sum of the report's
    measure, null if it has none. The fact table is only read. Earlier versions stay beside the current one
    for readers that still have them open, to be cleared by whoever owns the storage.
    """
    fact, version, totals = spark.read.parquet(store), uuid.uuid4().hex, []
    for name, (build, order, measure) in STORE_REPORTS.items():
        report, path = build(fact), f"{out}/versions/{version}/{name}"
        publish_csv_report(spark, report, path, order)
        written = spark.read.schema(report.schema).option("header", "true").csv(path)
        total = F.sum(measure).cast("double").alias("control_total")
        totals.append(written.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"), total))
    _switch(spark, out, version)
    return reduce(DataFrame.unionByName, totals)


def refresh_reports_from_store(spark: SparkSession, base: str) -> DataFrame:
    """Store the fact table of ``base``, then refresh all reports from the stored table."""
    prepare_session(spark)
    out = run_dir(spark, "refresh_reports_from_store")
    publish_parquet(spark, jobs.build_trade_fact(spark, base), f"{out}/trade_fact")
    return refresh_reports(spark, f"{out}/trade_fact", f"{out}/reports")
