"""Batch jobs write what they return, and reruns replace rather than add."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickbar.operators import adhoc as AH
from tickbar.operators import forecast as M
from tickbar.plans import history, jobs, outcomes, predictions, topic
from tickbar.sources import sinks, tables


def test_migrate_twice_leaves_the_same_rows(spark, scratch):
    folder = data_dir("odd")
    first = jobs.migrate_prediction_docs(spark, folder, scratch).collect()
    second = jobs.migrate_prediction_docs(spark, folder, scratch)
    assert second.count() == len(first)
    assert second.select("_id").distinct().count() == len(first)
    timed = predictions.read_predictions(spark, folder).where(F.col("ts").isNotNull())
    assert len(first) == timed.count()
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.count() == tables.prediction_docs(spark, folder).count() - len(first)
    assert glob.glob(f"{scratch}/predictions/day=*")


def test_backfill_rerun_replaces(spark, scratch):
    folder = data_dir("sf0.01")
    models = os.path.join(scratch, "models")
    out = os.path.join(scratch, "predictions")
    jobs.backfill_predictions_job(spark, folder, models, out)
    again = jobs.backfill_predictions_job(spark, folder, models, out)
    assert again.count() == history.drop_incomplete(spark, folder).count()
    assert again.select("symbol", "ts").distinct().count() == again.count()


def test_published_models_reload_and_score_the_same(spark, scratch):
    folder = data_dir("sf0.01")
    published = jobs.train_next_close_job(spark, folder, scratch)
    reloaded = sinks.read_current(spark, scratch)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, reloaded.collect()))
    bars = history.latest_bar(spark, folder)
    a = {r.symbol: r.predicted_price for r in M.score(bars, published).collect()}
    b = {r.symbol: r.predicted_price for r in M.score(bars, reloaded).collect()}
    assert a == b
    fresh = {r.symbol: r for r in history.trained_models(spark, folder).collect()}
    for r in reloaded.collect():
        assert r.n_train == fresh[r.symbol].n_train and r.n_test == fresh[r.symbol].n_test


def test_minute_bar_job_is_partitioned_by_date(spark, scratch):
    bars = jobs.trades_to_bars_job(spark, data_dir("sf0.001"), scratch)
    assert bars.count() > 0
    assert glob.glob(f"{scratch}/date=*")


def test_ingest_splits_every_message_once(spark, scratch):
    folder = data_dir("odd")
    valid = jobs.ingest_bar_messages_job(spark, folder, scratch)
    rejects = spark.read.parquet(f"{scratch}/rejects")
    total = tables.bar_messages(spark, folder).count()
    assert valid.count() + rejects.count() == total
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_outcomes_tell_no_rows_from_null(spark):
    folder = data_dir("sf0.01")
    none = jobs.agent_query_job(spark, folder, "SELECT * FROM {predictions} WHERE 1 = 0")
    assert [r.outcome for r in none.collect()] == ["no rows"]
    some = jobs.agent_query_job(spark, folder)
    assert some.count() > 0 and {r.outcome for r in some.collect()} == {"rows"}
    empty = spark.createDataFrame([], "_id string, answer double")
    assert AH.scalar_answer(empty).first().outcome == "no rows"
    null = spark.createDataFrame([("x", None)], "_id string, answer double")
    r = AH.scalar_answer(null).first()
    assert (r.field, r.outcome) == ("answer", "null answer")
    value = spark.createDataFrame([("x", 2.5)], "_id string, answer double")
    assert AH.scalar_answer(value).first().answer == "2.5"


def test_default_scalar_answer_is_the_busiest_symbol(spark):
    folder = data_dir("sf0.01")
    r = predictions.scalar_answer(spark, folder).first()
    top = (predictions.latest_timestamp(spark, folder)
           .orderBy(F.col("documents").desc(), F.col("symbol").asc_nulls_last()).first())
    assert (r.field, r.answer, r.outcome) == ("symbol", top.symbol, "value")


def test_a_failed_write_leaves_the_old_rows(spark, scratch):
    rows = spark.range(100).select("id", (F.col("id") % 4).cast("int").alias("part"))
    sinks.replace_table(rows, scratch, ["part"])
    fails = rows.withColumn("id", F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("made up to fail"))))
    for write in (lambda: sinks.replace_table(fails, scratch, ["part"]),
                  lambda: sinks.merge_table(fails, rows, scratch, ["id"], "part")):
        with pytest.raises(Exception, match="made up to fail"):
            write()
        assert spark.read.parquet(scratch).count() == 100
    assert sinks.replace_table(rows.where("part > 1"), scratch, ["part"]).count() == 50
    moved = rows.where("id = 2").withColumn("part", F.lit(3))
    assert {tuple(r) for r in sinks.merge_table(moved, moved, scratch, ["id"], "part").where("id in (2, 3)").collect()} == {(2, 3), (3, 3)}


def test_a_merge_reads_touched_partitions_only(spark, scratch):
    rows = spark.range(100).select("id", (F.col("id") % 4).cast("int").alias("part"), F.lit(None).cast("date").alias("day"))
    sinks.replace_table(rows, scratch, ["part", "day"])
    table = spark.read.parquet(scratch)
    chosen = sinks.in_partitions(table, rows.where("part = 2"), ["part", "day"])
    assert chosen.count() == 25
    assert len({r[0] for r in chosen.select(F.input_file_name()).collect()}) == 1
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan


def test_the_chain_serves_what_it_has_stored(spark, scratch):
    folder = data_dir("odd")
    served = outcomes.train_score_serve_job(spark, folder, scratch).collect()
    messages = topic.decode_bar_messages(spark, folder).collect()
    valid = [m for m in messages if m.valid]
    newest, counts = {}, Counter(m.symbol for m in valid)
    for m in sorted(valid, key=lambda m: (m.ts, m.partition, m.offset)):
        newest[m.symbol] = (m.ts, m.close, m.volume, counts[m.symbol])
    assert {r.symbol: (r.ts, r.close, r.volume, r.predictions) for r in served} == newest
    assert sum(r.predictions for r in served) + spark.read.parquet(f"{scratch}/topic/rejects").count() == len(messages)
    modelled = {r.symbol for r in sinks.read_current(spark, f"{scratch}/models").collect()}
    assert {r.symbol for r in served if r.predicted_price is not None} == modelled & set(newest)
    again = outcomes.train_score_serve_job(spark, folder, scratch).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, served), key=str)


def test_missed_bars_are_scored_once(spark, scratch):
    folder = data_dir("odd")
    added = outcomes.catch_up_predictions_job(spark, folder, scratch).collect()
    stored = {(r.symbol, r.ts) for r in predictions.read_predictions(spark, folder).collect()}
    want = {}
    for m in topic.decode_bar_messages(spark, folder).where("valid").orderBy("partition", "offset").collect():
        if (m.symbol, m.ts) not in stored:
            want[m.symbol, m.ts] = (m.partition, m.offset, m.close)
    assert want and {(r.symbol, r.ts): (r.partition, r.offset, r.close) for r in added} == want and len(added) == len(want)
    assert outcomes.catch_up_predictions_job(spark, folder, scratch).count() == len(added)
    assert spark.read.parquet(scratch).count() == tables.prediction_docs(spark, folder).count() + len(added)
