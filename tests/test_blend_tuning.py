import pytest

from dockcast.models.trees import TREE_PREDICTION
from dockcast.operators.blending import compute_blend_errors
from dockcast.operators.features import CONTEXT_FEATURES
from dockcast.plans import experiments
from dockcast.sources.scratch import materialize
from tests.support import rows


def test_tune_blend_materializes_predictions_instead_of_features(
    spark, planted, forecaster, out, monkeypatch
):
    features_df = experiments.build_validation_set(
        forecaster.baseline, planted.targets, planted.labels
    )
    expected_df = compute_blend_errors(
        forecaster.trees.predict(features_df), TREE_PREDICTION
    )
    materialized_columns = set()

    def spy_materialize(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    forecaster.save(spark, out)
    monkeypatch.setattr(experiments, "materialize", spy_materialize)
    actual_df = experiments.tune_blend(out, planted.targets, planted.labels)
    assert dict(rows(actual_df, "step", "mae")) == pytest.approx(
        dict(rows(expected_df, "step", "mae")), rel=1e-12
    )
    assert materialized_columns.isdisjoint(CONTEXT_FEATURES)
