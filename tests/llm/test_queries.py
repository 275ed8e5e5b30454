"""End-to-end tests of the built-in queries against reference SQL and on empty tables."""

from functools import partial

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockcast.llm import cli, queries, queries_sql
from dockcast.session import run_concurrently
from tests.support import assert_tables_equal, get_data_dir

TABLES = ["documents", "labels", "embeddings", "pages"]
QUERIES_WITH_SQL = [
    queries.warc_revisits,
    queries.top_k_search,
    queries.embedding_near_dedup,
]


def sample(name: str) -> pa.Table:
    return pq.read_table(f"{get_data_dir('sf0.01')}/{name}.parquet")


@pytest.fixture(scope="module")
def with_copies(tmp_path_factory) -> str:
    """Return a directory of sample tables extended with synthetic duplicates, near-duplicates and invalid rows."""
    data_dir = tmp_path_factory.mktemp("copies")
    pages = sample("pages")
    embeddings = sample("embeddings")
    htmls = [*pages["html"].to_pylist()[:20] * 3, None, None, "tiny", "tiny"]
    vectors = embeddings["embedding"].to_pylist()[:30]
    vectors += [
        [x + shift for x in vector] for vector in vectors for shift in (0.03, 0.06)
    ]
    vectors += [None, [0.0] * 64, [None] * 64, [float("nan")] * 64, [float("inf")] * 64]
    extra_rows = {
        "pages": pa.table({"page_id": range(9000, 9000 + len(htmls)), "html": htmls}),
        "embeddings": pa.table(
            {"vec_id": range(9000, 9000 + 50 * len(vectors), 50), "embedding": vectors}
        ),
    }
    for name, table in extra_rows.items():
        extended = pa.concat_tables([sample(name), table], promote_options="permissive")
        pq.write_table(extended, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, with_copies, query):
    connection = duckdb.connect()
    for name in ("pages", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{with_copies}/{name}.parquet'")
    expected = connection.sql(
        getattr(queries_sql, query.__name__.upper())
    ).to_arrow_table()
    assert_tables_equal(query(spark, with_copies).toArrow(), expected)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    for name in TABLES:
        pq.write_table(sample(name).schema.empty_table(), tmp_path / f"{name}.parquet")

    def run_query(query):
        return query(spark, str(tmp_path)).collect()

    assert run_concurrently(
        spark, [partial(run_query, query) for query in cli.JOBS]
    ) == 10 * [[]]


def test_cli_runs_job(spark, out):
    cli.main(
        arguments=["license_scan", "--data", get_data_dir("sf0.01"), "--output", out]
    )
    assert spark.read.parquet(out).count() == sample("documents").num_rows
