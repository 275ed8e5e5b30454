"""Audits of model predictions: target coverage, value validity, and stability across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from dockcast.errors import ModelError
from dockcast.frames import join_large, alias_columns, create_small_df
from dockcast.functions.numbers import differs, finite_or_null, is_finite, is_missing

RUN_KINDS = ("first", "second", "shuffled")

# Violating SCORING_RULES prevents a model from being scored. The other rule sets add stricter checks.
SCORING_RULES = {
    "n_absent_ids": "ids without a prediction",
    "n_unknown_ids": "unknown ids",
    "n_repeated_ids": "repeated ids",
    "n_missing_values": "missing values",
}
FINITE_RULES = SCORING_RULES | {"n_infinite": "infinite values"}
STRICT_RULES = FINITE_RULES | {"n_negative": "negative values"}
_COUNT_COLUMNS = ["n_predictions", "n_missing_values", "n_infinite", "n_negative"]


def match_predictions(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Aggregate to one row per model and id, with counts and a single ``prediction``, and left join the targets."""
    value = col("prediction")
    conditions = [
        lit(True),
        is_missing(value),
        ~is_missing(value) & ~is_finite(value),
        value < 0,
    ]
    count_exprs = dict(zip(_COUNT_COLUMNS, map(count_if, conditions), strict=True))
    per_id = predictions.groupBy("model", "id").agg(
        *alias_columns(count_exprs), F.max(value).alias("prediction")
    )
    return join_large(per_id, targets.withColumn("is_target", lit(True)), "id", "left")


def audit_predictions(
    predictions: DataFrame, targets: DataFrame, submissions: DataFrame | None = None
) -> DataFrame:
    """Count each model's rule violations against a table of unique target ids.

    The result has a row for every model in ``predictions`` or ``submissions``. A model is ``scorable`` if it has
    exactly one non-missing prediction per target, and has ``passed`` if, in addition, none is infinite or negative.
    """
    return audit_matched(
        match_predictions(predictions, targets.select("id")), targets, submissions
    )


def audit_matched(
    matched: DataFrame, targets: DataFrame, submissions: DataFrame | None = None
) -> DataFrame:
    """Build the ``audit_predictions`` report from the output of ``match_predictions``."""
    per_model = matched.groupBy("model").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        count("is_target").alias("n_known_ids"),
        count_if(col("is_target").isNull()).alias("n_unknown_ids"),
        count_if(col("n_predictions") > 1).alias("n_repeated_ids"),
    )
    if submissions is not None:
        per_model = per_model.join(
            submissions.select("model").distinct(), "model", "full"
        ).fillna(0)
    n_targets = targets.agg(count("*")).scalar()
    return per_model.withColumn("n_absent_ids", n_targets - col("n_known_ids")).select(
        "model",
        "n_predictions",
        *STRICT_RULES,
        passes_rules(SCORING_RULES).alias("scorable"),
        passes_rules(STRICT_RULES).alias("passed"),
    )


def passes_rules(rules: dict[str, str]) -> Column:
    """Return a boolean column that is true when an audit row violates none of the rules."""
    return greatest(*rules) == 0


def describe_defects(rules: dict[str, str]) -> Column:
    """Return a string column listing the rules that an audit row violates, with their counts."""
    messages = (
        when(col(name) > 0, concat(lit(f"{description}: "), col(name)))
        for name, description in rules.items()
    )
    return concat_ws(", ", *messages)


def require_valid_predictions(
    predictions: DataFrame, targets: DataFrame, rules: dict[str, str] = SCORING_RULES
) -> None:
    """Raise ``ModelError`` if a single model's ``id`` and ``prediction`` rows violate any of the rules."""
    submissions = create_small_df(
        predictions.sparkSession, [("model",)], "model string"
    )
    audit = audit_predictions(
        predictions.withColumn("model", lit("model")), targets, submissions
    )
    if defects := audit.select(describe_defects(rules)).first()[0]:
        raise ModelError(f"The predictions are unusable; {defects}")


def find_id_mismatches(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each (model, id) pair that is ``absent``, ``unknown`` or ``repeated``, with its prediction row count.

    Duplicates are aggregated first, so each id's map holds at most one entry per model.
    """
    counts_by_id = (
        predictions.groupBy("id", "model")
        .count()
        .groupBy("id")
        .agg(
            map_from_entries(collect_list(struct("model", "count"))).alias(
                "rows_by_model"
            )
        )
    )
    all_models = (
        predictions.select("model").distinct().agg(collect_list("model")).scalar()
    )
    is_target = col("is_target").isNotNull()
    n_rows = col("n_rows")
    problem = (
        when(~is_target, "unknown")
        .when(n_rows == 0, "absent")
        .when(n_rows > 1, "repeated")
    )
    return (
        counts_by_id.join(
            targets.select("id", lit(True).alias("is_target")), "id", "full"
        )
        .withColumn(
            "concerned",
            when(is_target, all_models).otherwise(map_keys("rows_by_model")),
        )
        .withColumn("model", explode("concerned"))
        .withColumn("n_rows", zeroifnull(try_element_at("rows_by_model", col("model"))))
        .select("model", "id", problem.alias("problem"), "n_rows")
        .filter(col("problem").isNotNull())
    )


def audit_run_stability(runs: DataFrame) -> DataFrame:
    """Count, per model, the predictions that change when the run is repeated or its input is shuffled.

    Only probes with exactly one finite prediction in each of the three runs are compared.
    """
    value = col("prediction")
    run_filters = {kind: col("run_kind") == kind for kind in RUN_KINDS}
    probes = (
        runs.filter(col("run_kind").isin(*RUN_KINDS))
        .groupBy("model", "probe_id")
        .agg(
            *(
                F.max(when(is_kind, finite_or_null(value))).alias(kind)
                for kind, is_kind in run_filters.items()
            ),
            least(*(count_if(is_kind) == 1 for is_kind in run_filters.values())).alias(
                "is_complete"
            ),
            count_if(~is_finite(value) | (value < 0)).alias("n_invalid"),
        )
    )
    first, second, shuffled = map(col, RUN_KINDS)
    is_comparable = col("is_complete") & second.isNotNull() & shuffled.isNotNull()
    defects = {
        "n_incomplete": count_if(~col("is_complete")),
        "n_invalid": F.sum("n_invalid"),
        "n_unrepeatable": count_if(is_comparable & differs(first, second)),
        "n_order_dependent": count_if(is_comparable & differs(first, shuffled)),
    }
    report = probes.groupBy("model").agg(
        count("*").alias("n_probes"), *alias_columns(defects)
    )
    return report.withColumn("passed", greatest(*defects) == 0)
