"""Sanity checks that run saved models on probe rows before submission or deployment."""

from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_if,
    format_string,
    lit,
    when,
)

from dockcast.frames import create_small_df, union_all
from dockcast.functions.numbers import differs, is_finite, seeded_hash
from dockcast.operators.probes import OPTIONAL_TARGET_COLUMNS
from dockcast.plans.evaluation import Models, answer, run_each_model
from dockcast.session import run_concurrently

SHUFFLE_SEED = 123

_CHECK_RESULT_SCHEMA = (
    "model string, n_probes long, n_not_finite long, n_negative long, n_unstable long, "
    "mean_prediction double, reason string"
)


def check_models(models: Models, probes: DataFrame) -> DataFrame:
    """Return one row per model with its first run's defect counts, a ``passed`` flag and any failure ``reason``.

    Each model runs on the probes four times: twice unchanged, once shuffled, and once without optional columns.
    Every run must return one finite, non-negative prediction per probe, and the first three runs must agree.
    """
    spark = probes.sparkSession
    results, errors_df = run_each_model(
        spark, models, partial(_run_model_checks, probes=probes)
    )
    results_df = create_small_df(
        spark,
        [(name, *result) for name, result in results.items()],
        _CHECK_RESULT_SCHEMA,
    )
    return union_all([results_df, errors_df]).withColumn("passed", col("reason") == "")


def _run_model_checks(model: Transformer, probes: DataFrame) -> Row:
    shuffle_key = seeded_hash(SHUFFLE_SEED, "id")
    inputs = {
        "first": probes,
        "second": probes,
        "shuffled": probes.repartition(shuffle_key).sortWithinPartitions(shuffle_key),
        "lean": probes.drop(*OPTIONAL_TARGET_COLUMNS),
    }
    first_prediction = col("first")
    is_unstable = differs(first_prediction, col("second")) | differs(
        first_prediction, col("shuffled")
    )
    defects = {"unstable answers": is_unstable}
    for run in inputs:
        value = col(run)
        n_predictions = col(f"n_{run}")
        defects[f"ids not answered as asked in the {run} run"] = n_predictions != col(
            "n_asked"
        )
        defects[f"negative or non-finite answers in the {run} run"] = (value < 0) | (
            n_predictions > 0
        ) & ~is_finite(value)
    failure_messages = [
        when(
            count_if(condition) > 0,
            format_string(f"{description}: %d", count_if(condition)),
        )
        for description, condition in defects.items()
    ]
    prediction_dfs = run_concurrently(
        probes.sparkSession, [partial(answer, model, df) for df in inputs.values()]
    )
    runs = {"asked": probes.select("id")} | dict(
        zip(inputs, prediction_dfs, strict=True)
    )
    summary_df = _pivot_runs(runs).agg(
        count_if(col("n_asked") > 0),
        count_if(~is_finite(first_prediction)),
        count_if(first_prediction < 0),
        count_if(is_unstable),
        avg(first_prediction),
        concat_ws("; ", *failure_messages),
    )
    return summary_df.first()


def _pivot_runs(runs: dict[str, DataFrame]) -> DataFrame:
    """Pivot to one row per id, with each run's prediction in ``<name>`` and its row count in ``n_<name>``."""
    combined_df = union_all(
        df.withColumn("run", lit(index)) for index, df in enumerate(runs.values())
    )
    agg_exprs = []
    for index, name in enumerate(runs):
        in_run = col("run") == index
        agg_exprs += [
            F.max(when(in_run, col("prediction"))).alias(name),
            count_if(in_run).alias(f"n_{name}"),
        ]
    return combined_df.groupBy("id").agg(*agg_exprs)
