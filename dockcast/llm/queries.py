"""Predefined queries that run the corpus operators on full tables. Each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from dockcast.llm import warc
from dockcast.llm.bpe import BpeTokenizer, encode_texts
from dockcast.llm.embedding_dedup import cluster_embeddings
from dockcast.llm.licenses import scan_licenses
from dockcast.llm.line_dedup import remove_repeated_chunks
from dockcast.llm.mixing import mix_sources
from dockcast.llm.quality import score_quality
from dockcast.llm.sentence_dedup import remove_repeated_spans
from dockcast.llm.simhash import cluster_by_simhash
from dockcast.llm.top_k import exact_top_k
from dockcast.llm.vectors import as_sparse, is_finite_vector, quantize
from dockcast.sources.scratch import scratch_path

VOCABULARY = "word_bpe_49k.json"


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with duplicate payloads as revisit records, read them back, and resolve the revisits."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        warc.deduplicate(warc.build_response_records(table(spark, data_dir, "pages"))),
        archive_dir,
    )
    resolved = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by integer inner product for each vector whose id is divisible by 100."""
    embeddings = table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    vectors = embeddings.select(
        "vec_id", as_sparse(quantize(col("embedding"), 1024)).alias("entries")
    )
    return exact_top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. Labels of the ``held_out`` third are reserved for evaluation."""
    scored = score_quality(
        table(spark, data_dir, "documents"),
        load_trusted_documents(spark, data_dir),
        ["doc_id"],
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component at a cosine similarity of at least 0.95."""
    return cluster_embeddings(table(spark, data_dir, "embeddings"), threshold=0.95)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, sampling each source in proportion to the square root of its size."""
    return mix_sources(table(spark, data_dir, "documents"), temperature=2.0)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, its offsets, and the names of all matched licenses."""
    best_match = get("license_matches", 0)
    return scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "coverage",
        best_match["start"].alias("match_start"),
        best_match["end"].alias("match_end"),
        size("license_matches").alias("n_matches"),
        array_join(array_sort(array_distinct("license_matches.license")), ",").alias(
            "licenses"
        ),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return with_token_digests(table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    clusters = cluster_by_simhash(
        table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus, and count the removed sentences and characters."""
    deduped = remove_repeated_spans(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_chars = aggregate(
        "removed_ranges", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduped.select(
        "doc_id", "text", "n_sentences_removed", n_chars.alias("n_chars_removed")
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents labeled as good, excluding the holdout set."""
    return table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~_is_holdout()
    )


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and SHA-256 digests of the space-joined token ids and the decoded text."""
    encoded = encode_texts(docs, BpeTokenizer.from_file(VOCABULARY), with_decoded=True)
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
