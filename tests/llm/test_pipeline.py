from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from dockcast.frames import create_small_df
from dockcast.llm.queries import table
from dockcast.sources.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, rows


def collect_stage_outputs(spark, docs_df) -> list[list]:
    """Collect the input rows and each stage's output, asserting that only the last stage changes the schema."""
    results = [docs_df.collect()]
    for stage_no, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, get_data_dir("sf0.01")))
        assert docs_df.dtypes == input_df.dtypes or stage_no == len(
            corpus_pipeline.STAGES
        )
        results.append(docs_df.collect())
    return results


@pytest.fixture(scope="module")
def stages(spark) -> list[list]:
    docs_df = table(spark, get_data_dir("sf0.01"), "documents")
    edge_cases = [
        (None,) * 5,
        (5000, "", None, None, 0),
        (5001, generate_text(1, 5000), "en", None, None),
    ]
    docs_df = docs_df.union(
        create_small_df(spark, edge_cases, docs_df.schema.toDDL())
    ).union(docs_df.filter("doc_id < 20"))
    conflicting_output_cols = dict.fromkeys(
        ["score", "predicted", "n_lines_removed", "copy_no"], lit("own")
    )
    return collect_stage_outputs(
        spark, with_conflicting_columns(docs_df).withColumns(conflicting_output_cols)
    )


def test_quality_filter_retains_only_high_quality_documents(spark, stages):
    retained_ids = {row.doc_id for row in stages[1]}
    labels = rows(table(spark, get_data_dir("sf0.01"), "labels"), "doc_id", "quality")
    assert sum(
        (doc_id in retained_ids) == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)


def test_line_dedup_shortens_texts_and_updates_n_chars(stages):
    assert Counter(row.doc_id for row in stages[2]) == Counter(
        row.doc_id for row in stages[1]
    )
    original_texts = {row.doc_id: row.text for row in stages[1]}
    changed_rows = [row for row in stages[2] if row.text != original_texts[row.doc_id]]
    assert changed_rows and all(
        row.n_chars == len(row.text) < len(original_texts[row.doc_id])
        for row in changed_rows
    )


def test_removes_duplicate_documents(stages):
    assert len({row.text for row in stages[3]}) == len(stages[3]) < len(stages[2])
    assert set(stages[3]) <= set(stages[2])


def test_mix_samples_with_replacement_and_all_rows_are_tokenized(stages):
    assert set(stages[4]) < set(stages[3]) and len(stages[4]) == pytest.approx(
        len(stages[3]), rel=0.2
    )
    assert Counter(row.doc_id for row in stages[5]) == Counter(
        row.doc_id for row in stages[4]
    )
    assert all(row.n_tokens == len(row.token_ids) for row in stages[5])


def test_preserves_passthrough_columns_with_conflicting_names(stages):
    assert_conflicting_columns_unchanged(stages[4])
    assert {
        (row.score, row.predicted, row.n_lines_removed, row.copy_no)
        for row in stages[4]
    } == {4 * ("own",)}


def test_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, get_data_dir("sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
