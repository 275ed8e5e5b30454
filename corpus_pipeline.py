"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the directory of the input tables. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from dockcast.frames import available_columns
from dockcast.llm.cli import main
from dockcast.llm.columns import column_named
from dockcast.llm.line_dedup import remove_repeated_chunks
from dockcast.llm.mixing import mix_sources
from dockcast.llm.quality import score_quality
from dockcast.llm.queries import table, load_trusted_documents, with_token_digests
from dockcast.llm.simhash import drop_near_duplicates
from dockcast.sources.scratch import scratch_path, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no document has a positive label, keep them all."""
    scored = score_quality(_pack_documents(docs), load_trusted_documents(spark, sf_dir))
    return _unpacked(scored.filter(col("predicted") == 1), docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and update ``n_chars`` for changed texts. Rows left empty are kept."""
    cleaned = remove_repeated_chunks(_pack_documents(docs))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_lines_removed") > 0, length).otherwise(
            col("others.n_chars")
        )
        cleaned = cleaned.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpacked(cleaned, docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    A document may be sampled any number of times and always keeps its id. Documents without a source are
    treated as a single source.
    """
    return _unpacked(mix_sources(_pack_documents(docs), temperature=2.0), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text), with SHA-256 digests of the ids and the decoded text."""
    return with_token_digests(docs).select(
        "doc_id", "source", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mix", mix),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, and copy all columns except ``text`` into a struct so outputs cannot overwrite them."""
    passthrough = struct(
        *(column_named(name) for name in docs.columns if name != "text")
    )
    return docs.select(
        *available_columns(docs, ["doc_id", "text", "source"]),
        passthrough.alias("others")
    )


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(
        [
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


if __name__ == "__main__":
    main([run])
