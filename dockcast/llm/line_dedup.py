"""Removing repeated runs of lines, cut into content-defined chunks, in built-in functions only.

A rolling hash over the hashes of the last few lines decides where a chunk ends. Cuts depend on nearby lines alone,
so a passage is cut alike wherever it stands, but for its edges. Chunks whose hash recurs anywhere in the corpus are
suspects. Only their bytes are shuffled and compared, and all but the first of each equal group are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from dockcast.llm.columns import document_key, join_lookup, let, unique_column_name
from dockcast.sources.scratch import materialize


def remove_repeated_chunks(
    docs: DataFrame, window_lines: int = 2, divisor: int = 2
) -> DataFrame:
    """Every input row, with ``text`` less the lines of repeated chunks, and their number in ``n_lines_removed``.

    Lines end at line feeds and are compared byte by byte. Of equal chunks, the first in the document with the
    smallest id stays; null ids rank last. See ``line_chunks`` for the arguments.

    Null, empty and one-line texts are unchanged, and so are chunks with fewer than two lines that are not blank. A
    text that loses all its lines becomes empty. Rows that agree in id and text are one document, and get the same
    result.
    """
    key, suspects, spared = (
        unique_column_name(docs, stem) for stem in ("key", "suspects", "spared")
    )
    keyed = docs.withColumn(key, document_key())

    chunks = let(
        _lines(),
        lambda lines: _hash_chunks(
            lines, split_into_chunks(lines, window_lines, divisor)
        ),
    )
    headers = materialize(keyed.select(key, inline(chunks)))
    recurring = (
        headers.groupBy("chunk_hash")
        .count()
        .filter(col("count") > 1)
        .select("chunk_hash")
    )
    by_document = join_lookup(headers, recurring, "chunk_hash", "left_semi").groupBy(
        key
    )
    marked = join_lookup(
        keyed, by_document.agg(collect_set("chunk").alias(suspects)), key, "left"
    )
    marked = materialize(marked, compression="zstd")
    clean = marked.filter(col(suspects).isNull())
    suspected = marked.filter(col(suspects).isNotNull())

    contents = let(
        _lines(),
        lambda lines: transform(
            suspects, lambda chunk: _chunk_with_content(lines, chunk)
        ),
    )
    equal_bytes = suspected.select(key, inline(contents)).groupBy("content")
    firsts = equal_bytes.agg(F.min(struct(key, "chunk")).alias("place")).select(
        "place.*"
    )
    compared = join_lookup(
        suspected,
        firsts.groupBy(key).agg(collect_set("chunk").alias(spared)),
        key,
        "left",
    )

    suspect_lines, spared_lines = (
        flatten(transform(name, _line_numbers)) for name in (suspects, spared)
    )
    compared = compared.withColumn(
        suspects, array_except(suspect_lines, coalesce(spared_lines, array()))
    )
    changed = compared.withColumns(
        {"text": _remove_lines(col(suspects)), "n_lines_removed": size(suspects)}
    )
    return (
        clean.withColumn("n_lines_removed", lit(0))
        .drop(key, suspects)
        .union(changed.drop(key, suspects, spared))
    )


def split_into_chunks(lines: Column, window_lines: int = 2, divisor: int = 2) -> Column:
    """Cut an array of lines into chunks ``(first, last)``, with lines counted from 1.

    A line is a *hit* if the rolling hash of the ``window_lines`` lines up to it is a multiple of ``divisor``. A chunk
    ends at each hit that does not follow another, except where that would leave a single line at either end of the
    text. So chunks have at least two lines, and about ``divisor + 2`` on average.
    """
    if not (1 <= window_lines <= 32 and divisor >= 2):
        raise ValueError(
            "The window must have 1 to 32 lines, and the divisor must be at least 2"
        )
    n_lines = size(lines)
    numbers = sequence(lit(1), n_lines)

    def hits(hashes: Column) -> Column:
        return transform(
            numbers,
            lambda line: _rolling_hash(hashes, line, window_lines) % divisor == 0,
        )

    def cuts(is_hit: Column) -> Column:
        inner = F.filter(numbers, lambda line: line.between(2, n_lines - 2))
        return F.filter(
            inner, lambda line: element_at(is_hit, line) & ~element_at(is_hit, line - 1)
        )

    def between(cuts: Column) -> Column:
        return zip_with(
            array_prepend(cuts, 0),
            array_append(cuts, n_lines),
            lambda before, last: struct(
                (before + 1).alias("first"), last.alias("last")
            ),
        )

    line_hashes = transform(lines, lambda line: xxhash64(line))
    return let(let(let(line_hashes, hits), cuts), between)


def chunk_hash(lines: Column) -> Column:
    return xxhash64(lines)


def _rolling_hash(hashes: Column, line: Column, window_lines: int) -> Column:
    """A cyclic polynomial: the exclusive or of the window's line hashes, each rotated by its age."""
    rolling = element_at(hashes, line)
    for age in range(1, window_lines):
        earlier = coalesce(get(hashes, line - 1 - age), lit(0))
        rolling = rolling.bitwiseXOR(
            shiftleft(earlier, age).bitwiseOR(shiftrightunsigned(earlier, 64 - age))
        )
    return rolling


def _hash_chunks(lines: Column, chunks: Column) -> Column:
    """``(chunk, chunk_hash)`` for the chunks that have text on two lines or more."""
    filled = F.filter(
        chunks,
        lambda chunk: size(
            F.filter(_slice_lines(lines, chunk), lambda line: line.rlike(r"\S"))
        )
        > 1,
    )
    return transform(
        filled,
        lambda chunk: struct(
            chunk.alias("chunk"),
            chunk_hash(_slice_lines(lines, chunk)).alias("chunk_hash"),
        ),
    )


def _chunk_with_content(lines: Column, chunk: Column) -> Column:
    return struct(
        chunk.alias("chunk"),
        array_join(_slice_lines(lines, chunk), "\n").cast("binary").alias("content"),
    )


def _remove_lines(removed_lines: Column) -> Column:
    def kept(lines: Column) -> Column:
        numbers = array_except(sequence(lit(1), size(lines)), removed_lines)
        return transform(numbers, lambda line: element_at(lines, line))

    return array_join(let(_lines(), kept), "\n")


def _lines() -> Column:
    return split(coalesce(col("text"), lit("")), "\n")


def _line_numbers(chunk: Column) -> Column:
    return sequence(chunk["first"], chunk["last"])


def _slice_lines(lines: Column, chunk: Column) -> Column:
    """The chunk's lines. Inside a lambda, the built-in ``slice`` would copy all lines for every chunk."""
    return transform(_line_numbers(chunk), lambda line: element_at(lines, line))
