import math
import shutil
from pathlib import Path

import pytest
from pyspark.ml.feature import SQLTransformer

from dockcast.checks.predictions import STRICT_RULES, require_valid_predictions
from dockcast.checks.tables import (
    require_cardinality,
    require_eval_tables,
    require_safe_targets,
)
from dockcast.errors import DataError, ModelError
from dockcast.frames import create_small_df
from dockcast.models.constant import ConstantModel
from dockcast.models.plugin import PluginModel
from dockcast.operators.probes import build_all_probes, build_first_probes
from dockcast.plans.dataset import read_labels, read_targets, write_dataset
from dockcast.plans.evaluation import evaluate_models, evaluate_predictions
from dockcast.plans.model_checks import check_models
from dockcast.queries import evaluation as queries
from dockcast.queries.inputs import tables
from tests.plugins import FaultyPlugin
from tests.support import (
    SAMPLE_RIDES,
    collect_by_key,
    read_published_csv,
    ride,
    ride_log,
    rows,
)


def make_stub_model(prediction_expr: str, condition: str = "true") -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {prediction_expr} AS prediction FROM __THIS__ WHERE {condition}"
    )


@pytest.fixture(scope="module")
def eval_tables(spark, tmp_path_factory):
    dataset = write_dataset(
        ride_log(spark, SAMPLE_RIDES), str(tmp_path_factory.mktemp("dataset"))
    )
    return read_targets(spark, dataset), read_labels(spark, dataset)


def test_records_failed_models_and_ranks_valid_models(eval_tables, out):
    models = {
        "hundred": ConstantModel(),
        "negative": ConstantModel(-1),
        "absent": f"{out}-absent",
        "crashing": make_stub_model("1 / (id - id)"),
        "incomplete": make_stub_model("1", "id > 1"),
        "wordy": make_stub_model("if(id = 0, 'many', '1.5')"),
    }
    result = evaluate_models(models, *eval_tables, out, scored_rows_format="parquet")
    [file] = Path(result.version.path("leaderboard.csv")).glob("*.csv")
    lines = file.read_text().splitlines()
    assert lines[1] == "1,negative,OVERALL,9,0.555556,0.881917,0.555556,0.0,9"
    assert lines[4:] == [
        "4,hundred,OVERALL,9,99.444444,99.446803,0.555556,100.0,0",
        "5,hundred,city 1,8,99.5,99.502513,0.5,100.0,",
        "6,hundred,city 2,1,99.0,99.0,1.0,100.0,",
    ]
    reasons = dict(rows(result.failures, "model", "reason"))
    assert "No model has been saved" in reasons.pop("absent")
    assert "DIVIDE_BY_ZERO" in reasons.pop("crashing")
    assert reasons == {
        "incomplete": "ids without a prediction: 2",
        "wordy": "missing values: 1",
    }
    assert (
        result.failures.sparkSession.read.parquet(
            result.version.path("scored_rows")
        ).count()
        == 18
    )


def test_job_raises_and_saves_tracebacks_when_all_models_fail(spark, eval_tables, out):
    models = {
        "absent": f"{out}-absent",
        "crashing": PluginModel.of_class(FaultyPlugin, b"no such column"),
    }
    with pytest.raises(ModelError, match="No model can be scored. absent"):
        evaluate_models(models, *eval_tables, out)
    _, crash = read_published_csv(spark, f"{out}/failed_runs", "failures.csv")
    assert crash["reason"] == "KeyError: 'no such column'"
    assert "else targets[self.fault]" in crash["traceback"]


def test_query_raises_and_saves_all_reasons_when_no_model_is_scorable(
    spark, odd_dir, tmp_path, out, monkeypatch
):
    for name in ("predictions", "eval_targets", "eval_labels"):
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path)
    spark.range(20).selectExpr("'idle ' || id AS model").write.parquet(
        str(tmp_path / "submissions.parquet")
    )
    monkeypatch.setattr(queries, "scratch_path", lambda *_: out)
    with pytest.raises(ModelError, match="No model can be scored"):
        queries.evaluate_submissions(spark, str(tmp_path))
    reasons = [
        record["reason"]
        for record in read_published_csv(spark, f"{out}/failed_runs", "failures.csv")
    ]
    assert reasons == 20 * ["ids without a prediction: 120"]


def test_reports_reason_for_each_rejected_submission(spark, odd_dir, out):
    predictions, submissions, *dataset = tables(
        spark, odd_dir, "predictions", "submissions", "eval_targets", "eval_labels"
    )
    assert dict(
        rows(evaluate_predictions(predictions, submissions, *dataset, out).failures)
    ) == {
        "cedar": "repeated ids: 1, missing values: 1",
        "gap": "ids without a prediction: 2, unknown ids: 1, repeated ids: 1, missing values: 1",
        "idle": "ids without a prediction: 120",
    }
    with pytest.raises(ModelError, match="No model can be scored"):
        evaluate_predictions(
            predictions, submissions.filter("model = 'idle'"), *dataset, out
        )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ("id station_id hour_ts user_type demand", "leaking columns demand,user_type"),
        ("station_key date hour", "no id column$"),
        ("id target_hour_start", "no station column"),
        ("id start_station_id date", "no time column"),
    ],
)
def test_rejects_targets_with_leaking_or_missing_columns(spark, columns, message):
    targets = create_small_df(
        spark, [], ", ".join(f"{name} string" for name in columns.split())
    )
    with pytest.raises(DataError, match=message):
        require_safe_targets(targets)


def test_mismatched_eval_tables_report_violated_rule(eval_tables):
    targets, labels = eval_tables
    cases = {
        "absent from the labels: city": (targets, labels.drop("city")),
        "repeated target ids: 9": (targets.union(targets), labels),
        "without a label: 1, label ids without a target: 1": (
            targets.filter("id != 0"),
            labels.filter("id != 1"),
        ),
    }
    for message, pair in cases.items():
        with pytest.raises(DataError, match=message):
            require_eval_tables(*pair)


def test_declared_join_cardinality_is_enforced(spark):
    unique_df = spark.range(3)
    duplicated_df = spark.range(3).union(spark.range(1))
    require_cardinality(duplicated_df, unique_df, ["id"], "many_to_one")
    for left, lookup, cardinality in [
        (duplicated_df, unique_df, "one_to_one"),
        (unique_df, duplicated_df, "many_to_one"),
    ]:
        with pytest.raises(DataError, match=cardinality):
            require_cardinality(left, lookup, ["id"], cardinality)


def test_only_strict_rules_reject_negative_and_infinite_values(spark):
    predictions = create_small_df(
        spark, [(0, -1.0), (1, math.inf)], "id long, prediction double"
    )
    require_valid_predictions(predictions, spark.range(2))
    with pytest.raises(ModelError, match="infinite values: 1, negative values: 1"):
        require_valid_predictions(predictions, spark.range(2), STRICT_RULES)
    with pytest.raises(ModelError, match="ids without a prediction: 2"):
        require_valid_predictions(predictions.limit(0), spark.range(2))


def test_check_models_reports_each_failure_type(spark, out):
    models = {
        "sound": make_stub_model("weekday"),
        "absent": out,
        "negative": make_stub_model("-1"),
        "silent": make_stub_model("1", "false"),
        "by position": PluginModel.of_class(FaultyPlugin, b"by position"),
        "needs hour": PluginModel.of_class(FaultyPlugin, b"hour"),
    }
    report = collect_by_key(
        check_models(models, build_all_probes(ride_log(spark, SAMPLE_RIDES))), "model"
    )
    assert {name: row["passed"] for name, row in report.items()} == dict.fromkeys(
        models, False
    ) | {"sound": True}
    assert report["sound"]["n_probes"] == report["negative"]["n_negative"] == 6
    assert "ids not answered as asked in the first run: 6" in report["silent"]["reason"]
    assert report["by position"]["n_unstable"] > 0
    assert "KeyError: 'hour'" in report["needs hour"]["reason"]


def test_probes_require_ride_with_valid_timestamp(spark):
    with pytest.raises(DataError, match="no ride has a valid time"):
        build_first_probes(ride_log(spark, [ride("a", "1", None)]))
