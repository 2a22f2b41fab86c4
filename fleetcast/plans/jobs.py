"""Runnable jobs over one data set folder.

Each function takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame. They are
the entry points a scheduler calls; the operators they compose live in
:mod:`fleetcast.operators`, :mod:`fleetcast.sources` and :mod:`fleetcast.streaming`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators import (audits, evaluation, explanations, precursors, scoring, survival, thresholds,
                                 timeline, topic, training)
from fleetcast.operators import features as feat
from fleetcast.operators import machine_log as ml
from fleetcast.plans.runtime import materialize, scratch_path
from fleetcast.sources import messages, models, series_csv
from fleetcast.sources.tables import RawTables


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def machine_log(spark: SparkSession, folder: str) -> DataFrame:
    r = _raw(spark, folder)
    return ml.build_machine_log(r.telemetry(), r.machines(), r.errors(), r.maint(),
                                r.failures())


def machine_series(spark: SparkSession, folder: str) -> DataFrame:
    """The machine log numbered by tick, written once below the shared folder."""
    return feat.machine_series(machine_log(spark, folder))


# Loaders ---------------------------------------------------------------------------

def load_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with the fixed schema; a missing datetime or machineid fails."""
    return _raw(spark, folder).telemetry()


def load_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw error log with the fixed schema."""
    return _raw(spark, folder).errors()


def load_maint(spark: SparkSession, folder: str) -> DataFrame:
    """Raw maintenance log with the fixed schema."""
    return _raw(spark, folder).maint()


def load_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw failure log with the fixed schema."""
    return _raw(spark, folder).failures()


def load_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw roster with the fixed schema."""
    return _raw(spark, folder).machines()


# Machine log -----------------------------------------------------------------------

def event_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve 0/1 flags per machine and exact event time."""
    r = _raw(spark, folder)
    return ml.event_flags(r.errors(), r.maint(), r.failures()).select(
        "machineid", "datetime", *ml.schemas.LOG_FLAGS)


def known_machine_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of machines on the roster."""
    r = _raw(spark, folder)
    return ml.known_machine_telemetry(r.telemetry(), r.machines())


# Features --------------------------------------------------------------------------

def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and tick after warm-up: 36 features and the 84-reading look-ahead
    failure label."""
    return feat.training_set(machine_series(spark, folder))


def rolling_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 12, 24 and 36-row means and deviations of each sensor, long form."""
    # Flags don't matter here, so they are neither joined nor written.
    return feat.rolling_sensor_stats(feat.machine_series(machine_log(spark, folder).select("machineid", *feat.SERIES_ORDER)))


def time_since_training(spark: SparkSession, folder: str) -> DataFrame:
    """Event counters under the historical training-time rule."""
    return feat.event_counters(machine_series(spark, folder), "training")


def time_since_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Event counters under the live scorer's rule, from the warm-up tick on."""
    return feat.event_counters(machine_series(spark, folder), "serving")


def failure_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Look-ahead failure label of every reading."""
    return feat.failure_labels(machine_series(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows as ordered 36-element feature arrays."""
    return feat.feature_vectors(build_training_set(spark, folder))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine class balance of the training rows."""
    return feat.label_balance(build_training_set(spark, folder))


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training set, written once below the shared folder for reuse."""
    return materialize(build_training_set(spark, folder), "training_set")


# Models and scoring ----------------------------------------------------------------

def _nodes(spark: SparkSession, folder: str) -> DataFrame:
    return models.load_model_nodes(spark, f"{folder}/model_nodes.parquet")


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    """Scored training rows, written once: the reports read the probability several
    times, and the tree descent is the costly part."""
    return materialize(scoring.score_training_set(training_table(spark, folder),
                                                  _nodes(spark, folder)), "scored")


def series_and_scores(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The numbered machine log and its scored training rows, each written once. The features, by far the widest
    rows, go from their windows straight to the models and are not written."""
    series = materialize(machine_series(spark, folder), "series")
    return series, materialize(scoring.score_training_set(feat.training_set(series), _nodes(spark, folder)), "scored")


def load_model_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored node table; a missing store gives no models."""
    return _nodes(spark, folder)


def save_machine_models(spark: SparkSession, folder: str) -> DataFrame:
    """Write the node table into a fresh store partitioned by machine; read it back."""
    store = scratch_path(spark, "model_store")
    models.save_machine_models(_nodes(spark, folder), store)
    return models.load_model_nodes(spark, store)


def score_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probability and class of every training row under its machine's model."""
    return scoring.score_training_set(training_table(spark, folder), _nodes(spark, folder))


def evaluate_machine_models(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and rates per modelled machine over its training rows."""
    return evaluation.evaluate(_scored(spark, folder))


def classification_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact accuracy interval, no-information test, kappa and McNemar per machine."""
    counts = evaluation.confusion_counts(_scored(spark, folder))
    return evaluation.classification_stats(counts)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Gain, cover and split-count shares of each feature per stored model."""
    return evaluation.feature_importance(_nodes(spark, folder))


def failure_recall_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows with a coming failure and whether the model caught it."""
    return evaluation.failure_recall_rows(_scored(spark, folder))


def choose_alarm_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The best alarm threshold of each machine's model, and how well it ranks coming failures."""
    return thresholds.choose_alarm_thresholds(_scored(spark, folder))


def explain_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The feature behind every alarm over the training rows."""
    return explanations.explain_alarms(training_table(spark, folder), _nodes(spark, folder))


def error_by_tree_count(spark: SparkSession, folder: str) -> DataFrame:
    """Training-row error of each stored model as its trees are added one by one."""
    return evaluation.error_by_tree_count(training_table(spark, folder), _nodes(spark, folder))


def model_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Machines with readings against stored models."""
    return evaluation.model_coverage_audit(known_machine_telemetry(spark, folder),
                                           _nodes(spark, folder))


def fleet_alarm_timeline(spark: SparkSession, folder: str, threshold: float = scoring.THRESHOLD) -> DataFrame:
    """Alarms and the failures that followed, by machine and day."""
    series, scored = series_and_scores(spark, folder)
    return timeline.fleet_alarm_timeline(series, scored, threshold)


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain every machine, and put the better models into a copy of the folder's model store."""
    path, store = scratch_path(spark, "machine_log"), scratch_path(spark, "model_store")
    ml.store_machine_log(machine_log(spark, folder), path)
    rows = materialize(feat.training_set(feat.machine_series(ml.read_machine_log(spark, path))), "training_set")
    models.save_machine_models(_nodes(spark, folder), store)
    return training.retrain_and_promote(rows, store)


def fleet_latest_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Latest failure probability of every modelled machine."""
    series = materialize(machine_series(spark, folder), "series")
    scored = materialize(scoring.score_training_set(
        materialize(feat.training_set(series), "training_set"), _nodes(spark, folder)), "scored")
    return evaluation.fleet_latest_risk(scored, series)


def riskiest_machines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten machines most at risk now."""
    return evaluation.riskiest_machines(fleet_latest_risk(spark, folder), 10)


def failure_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """How early the stored model warned of each recorded failure."""
    series = materialize(machine_series(spark, folder), "series")
    nodes = _nodes(spark, folder)
    scored = materialize(scoring.score_training_set(
        materialize(feat.training_set(series), "training_set"), nodes), "scored")
    return evaluation.failure_lead_time(series, scored, nodes)


# Sensor topic ----------------------------------------------------------------------

def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/sensor_messages.parquet")


def decode_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid JSON sensor message as a typed record with its topic position."""
    return messages.decode(_topic(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that is not a valid record, set aside with its position."""
    return messages.quarantine(_topic(spark, folder))


def normalize_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed instants with epoch milliseconds and canonical ISO-8601 text."""
    return messages.normalize_instants(decode_sensor_messages(spark, folder))


def latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid record per machine."""
    return topic.latest_record(decode_sensor_messages(spark, folder))


def last_n_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The 36 newest records per machine."""
    return topic.last_n_readings(decode_sensor_messages(spark, folder), 36)


def ready_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Machines with at least 36 distinct instants."""
    return topic.ready_machines(decode_sensor_messages(spark, folder))


def sensor_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Newest reading and rolling statistics of each ready machine. The decoded records
    feed three aggregations, so the JSON is parsed once and written."""
    return topic.sensor_snapshot(materialize(decode_sensor_messages(spark, folder), "decoded"))


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor snapshot rounded to two decimals."""
    return topic.feature_summary(sensor_snapshot(spark, folder))


def stream_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, dropped and emitted records per machine under the live scorer's rule."""
    return topic.drop_report(decode_sensor_messages(spark, folder))


# Series files ----------------------------------------------------------------------

def export_machine_series(spark: SparkSession, folder: str,
                          machine_ids: Iterable[int] | None = None) -> DataFrame:
    """Write the chosen machines' (default: all) numbered series as CSV folders; return what they hold."""
    path = scratch_path(spark, "series_csv")
    series_csv.export_series(series_csv.select_machines(machine_series(spark, folder), machine_ids), path)
    return series_csv.load_series(spark, path)


def load_machine_series(spark: SparkSession, folder: str) -> DataFrame:
    """Export the series, then read the CSV folders back with the declared schema."""
    path = scratch_path(spark, "series_csv")
    series_csv.export_series(machine_series(spark, folder), path)
    return series_csv.load_series(spark, path)


def replay_series_as_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Exported series as keyed JSON sensor messages, one per complete reading."""
    msgs, _ = messages.series_to_messages(export_machine_series(spark, folder))
    return msgs


# Training --------------------------------------------------------------------------

def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 train/test split of each machine's rows, stratified by label, seed 275."""
    return training.stratified_split(training_table(spark, folder))


def _split_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Training-set rows on the train and on the test side of the split."""
    rows = training.with_split(training_table(spark, folder))
    return rows.where("is_train").drop("is_train"), rows.where("NOT is_train").drop("is_train")


def train_machine_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one model per machine on its training split; store and read back the nodes."""
    train, _ = _split_rows(spark, folder)
    store = scratch_path(spark, "model_store")
    models.save_machine_models(training.train_machine_models(train), store)
    return models.load_model_nodes(spark, store)


def train_fleet_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one pooled model on the training split of every machine; store and read back."""
    train, _ = _split_rows(spark, folder)
    store = scratch_path(spark, "fleet_model")
    models.save_machine_models(training.train_fleet_model(train), store)
    return models.load_model_nodes(spark, store)


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: confusion counts and error of its freshly trained model on the
    held-out test rows."""
    train, test = _split_rows(spark, folder)
    nodes = materialize(training.train_machine_models(train), "trained_nodes")
    # A row that can't be scored raises no alarm, so it counts as classified 0.
    scored = scoring.score_training_set(test, nodes).fillna(0, ["predicted"]).fillna(0.0, ["prediction"])
    counts = evaluation.confusion_counts(materialize(scored, "scored_test"))
    return counts.select("machineid", "n", "tp", "fp", "tn", "fn",
                         (counts["fp"] + counts["fn"]).cast("double").alias("errors"),
                         ).selectExpr("machineid", "n", "tp", "fp", "tn", "fn",
                                      "try_divide(errors, n) AS error_rate")


def training_error_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and boosting round: error on its own training rows while fitting."""
    train, _ = _split_rows(spark, folder)
    nodes = materialize(training.train_machine_models(train), "trained_nodes")
    return evaluation.error_by_tree_count(train, nodes).withColumnRenamed("trees", "round")


# Audits and upkeep -----------------------------------------------------------------

def build_machine_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store the machine log below the shared folder (only if absent) and read it back."""
    path = scratch_path(spark, "machine_log")
    ml.store_machine_log(machine_log(spark, folder), path)
    return ml.read_machine_log(spark, path)


def lost_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every event row that sets no flag in the machine log, with the reason."""
    r = _raw(spark, folder)
    return audits.lost_event_audit(r.telemetry(), r.machines(), r.errors(), r.maint(),
                                   r.failures())


def telemetry_quality_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats, conflicts, nulls, time span and roster membership per machine."""
    r = _raw(spark, folder)
    return audits.telemetry_quality(r.telemetry(), r.machines())


# Single operators over the whole tables ---------------------------------------------

def series_rows(spark: SparkSession, folder: str, machine_ids: Iterable[int] | None = None) -> DataFrame:
    """The chosen machines' (default: all) numbered series in the export layout (no files written)."""
    return series_csv.select_machines(machine_series(spark, folder), machine_ids).select(
        "machineid", "tick", *feat.schemas.SENSORS, *feat.schemas.SERIES_FLAGS)


def series_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete reading of every series as a typed sensor record."""
    records, _ = messages.series_to_records(series_rows(spark, folder))
    return records


def any_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any component fails on each reading."""
    return feat.failure_labels(machine_series(spark, folder)).select(
        "machineid", "tick", "any_failure")


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 12, 24 and 36-row means of each sensor."""
    return rolling_sensor_stats(spark, folder).drop("std")


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 12, 24 and 36-row sample deviations of each sensor."""
    return rolling_sensor_stats(spark, folder).drop("mean")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 2 x 2 counts of each modelled machine's classifications."""
    return evaluation.confusion_counts(_scored(spark, folder))


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of misclassified training rows per modelled machine."""
    return evaluation.evaluate(_scored(spark, folder)).select("machineid", "n", "error_rate")


def attach_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row with its machine's model, if any (number of trees)."""
    rows = scoring.attach_models(training_table(spark, folder).select("machineid", "tick"),
                                 scoring.machine_name(scoring.F.col("machineid")),
                                 _nodes(spark, folder))
    return rows.select("machineid", "tick", scoring.F.size("trees").alias("model_trees"))


def failure_precursors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean standardised sensor readings in the 48 readings before each component's
    failures: which sensor warns of which failure."""
    return precursors.failure_precursors(machine_series(spark, folder))


def component_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each component type still working after so many hours, to set replacement intervals."""
    raw = _raw(spark, folder)
    return survival.component_survival(survival.component_lives(
        ml.known_machine_telemetry(raw.telemetry(), raw.machines()), raw.maint(), raw.failures()))
