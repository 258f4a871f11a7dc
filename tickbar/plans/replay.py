"""Replays of the vendor history: a backtest with hourly retraining, and the
model table as it stood after each download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.functions.timecols import utc_date
from tickbar.operators import bars as B
from tickbar.operators import forecast as M
from tickbar.operators.backtest import hourly_retrained
from tickbar.operators.versions import versioned_models
from tickbar.plans.jobs import job_dir
from tickbar.session import WorkTables
from tickbar.sources import sinks, tables


def backtest_hourly_retrain_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predict every labelled bar with the model of its hour.  Writes the
    predictions by day and each symbol's R2 over them to ``r2``; returns the
    predictions."""
    out = out or job_dir(spark, "backtest", root)
    with WorkTables(spark, "backtest") as work:
        bars = work.write(B.complete_bars(tables.bar_history(spark, root)))
        predicted = hourly_retrained(bars, work).withColumn("day", utc_date("ts"))
        predicted = sinks.replace_table(predicted, f"{out}/predictions", ["day"]).drop("day")
    report = predicted.where("predicted_price is not null").groupBy("symbol").agg(F.count("*").alias("predicted"), M.r2_from().alias("r2"))
    report.write.mode("overwrite").parquet(f"{out}/r2")
    return predicted


def model_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the model table as of every download date, and compare each
    symbol's model with the one that it replaces.

    Version v uses the rows fetched by the end of the v-th UTC date with a
    download.  A symbol is refitted only in versions that change its bars;
    otherwise its model is carried over.  Each version is a partition of
    ``out`` that holds the whole model table and stays readable.  Dates with
    downloads, a few hundred a year, are read to the driver.
    """
    out = out or job_dir(spark, "model_versions", root)
    history = tables.bar_history(spark, root)
    dates = history.groupBy(utc_date("fetched_at").alias("date")).agg(F.max("fetched_at").alias("fitted_at"))
    numbered = [(k, r.date, r.fitted_at) for k, r in enumerate(dates.orderBy("date").collect(), 1)]
    versions = spark.createDataFrame(numbered, "version int, date date, fitted_at timestamp")
    with WorkTables(spark, "model-versions") as work:
        rows = history.withColumn("date", utc_date("fetched_at")).join(F.broadcast(versions.drop("fitted_at")), "date")
        # Dealt out by bar, so that all downloads of a bar are together from here on.
        downloads = B.normalize_bars(rows.repartition("symbol", "bar_ts"), "version")
        models = versioned_models(downloads, work).where("n_train is not null")
        whole = (models.withColumn("fit", F.col("version"))
                 .withColumn("version", F.explode(F.sequence("fit", F.least("until", F.lit(len(numbered))))))
                 # Carried over, a model replaces itself.
                 .withColumn("replaced_r2", F.when(F.col("version") == F.col("fit"), F.col("replaced_r2")).otherwise(F.col("r2")))
                 .join(F.broadcast(versions.drop("date")), "version")
                 .select("version", "symbol", "fitted_at", "features", "weights", "intercept", "n_train", "n_test", "r2", "replaced_r2"))
        published = sinks.replace_table(whole, out, ["version"])
    return published.select("version", "symbol", "fitted_at", "n_train", "n_test", "r2", "replaced_r2")
