"""Mixing sources to target weights by Poisson replication, in built-in functions only.

A source's *rate* is how often its documents must be repeated for it to fill its share of the mix. Each document
draws its number of copies from a Poisson distribution with that mean, by inverting the distribution at a hash of
the document. Counts and order thus depend on the seed and the data alone, and a retried task repeats itself.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from dockcast.llm.columns import let, unique_column_name
from dockcast.sources.scratch import broadcast_stored_if_small, materialize

# Documents with a higher rate are spread over the cluster in batches of so many copies, and multiplied there.
COPIES_PER_BATCH = 32


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """The mix in random order: a row per copy, with all input columns, ``copy_no`` (from 0) and ``shuffle_key``.

    See ``source_rates`` for the other arguments. Rows are dealt to partitions and sorted by ``shuffle_key``, a hash of
    the copy; order by it for a sequence that does not depend on the number of partitions.

    Documents with a null source form a source. Null and empty texts and null ids are drawn like any others. Rows
    that agree in id, source and text draw the same count, each for itself. An empty table gives an empty mix.
    """
    rates = compute_source_rates(docs, weights, temperature, epochs, size)
    source, rate, draw, batch = (
        unique_column_name(docs, stem)
        for stem in ("source_key", "rate", "draw", "batch")
    )
    lookup = broadcast_stored_if_small(
        rates.select(col("source").alias(source), col("rate").alias(rate))
    )
    rated = docs.join(lookup, col("source").eqNullSafe(col(source)))
    rated = rated.withColumn(draw, xxhash64(lit(seed), "doc_id", "source", "text"))

    count = poisson_quantile(col(rate), shiftrightunsigned(draw, 11) / float(2**53))
    batches = rated.withColumn(batch, explode(_copy_batches(count)))
    if not rates.filter(col("rate") > COPIES_PER_BATCH).isEmpty():
        is_heavy = col(rate) > COPIES_PER_BATCH
        batches = batches.filter(~is_heavy).union(
            batches.filter(is_heavy).repartition(draw, batch)
        )

    copies = batches.withColumn(
        "copy_no", explode(sequence(col(batch)["first"], col(batch)["last"]))
    )
    copies = copies.withColumn("shuffle_key", xxhash64(draw, "copy_no")).drop(
        source, rate, draw, batch
    )
    return copies.repartition("shuffle_key").sortWithinPartitions("shuffle_key")


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Per ``source``: its ``size``, its target ``share`` of the mix, and the ``rate`` of repetition that reaches it.

    The mix is ``epochs`` times as large as the corpus. ``size`` measures a document, by default in characters plus
    one for its end; null and negative sizes count as 0. ``weights`` are normalised over the sources that have any
    size, and sources they leave out get no share. Without weights, a source weighs ``size ** (1 / temperature)``.
    """
    if not (
        0 < temperature
        and all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative"
        )
    size = coalesce(length("text"), lit(0)) + 1 if size is None else size
    sizes = docs.groupBy("source").agg(
        F.sum(greatest(size.cast("long"), lit(0))).alias("size")
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        named = [
            lit(part)
            for name, value in weights.items()
            if name is not None
            for part in (name, float(value))
        ]
        listed = try_element_at(
            create_map(*named).cast("map<string, double>"), col("source").cast("string")
        )
        weight = when(col("source").isNull(), weights.get(None)).otherwise(listed)
    weighted = materialize(
        sizes.withColumn("weight", coalesce(when(col("size") > 0, weight), lit(0.0)))
    )
    [(total_size, total_weight)] = weighted.agg(
        F.sum("size"), F.sum("weight")
    ).collect()
    share = col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_size or 0) / greatest("size", lit(1))
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def poisson_quantile(mean: Column, uniform: Column) -> Column:
    """The least count whose cumulative Poisson probability exceeds ``uniform``, a number in [0, 1).

    Probabilities are carried as logarithms, since ``exp(-mean)`` is zero in double precision for large means. The
    sum runs so far past the mean that the rest of the distribution weighs less than 2^-53.
    """

    def state(log_chance: Column, below: Column, count: Column) -> Column:
        return struct(
            log_chance.alias("log_chance"), below.alias("below"), count.alias("count")
        )

    def add_next(before: Column, count: Column) -> Column:
        below = before["below"] + exp(before["log_chance"])
        passed = before["count"] + (below <= uniform).cast("long")
        return state(before["log_chance"] + log(mean / count), below, passed)

    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 12))
    summed = aggregate(counts, state(-mean, lit(0.0), lit(0).cast("long")), add_next)
    return when(mean > 0, summed["count"]).otherwise(0)


def _copy_batches(count: Column) -> Column:
    """The numbers from 0 to ``count - 1`` as ``(first, last)`` ranges; none for a count of 0."""

    def ranges(count: Column) -> Column:
        firsts = when(count > 0, sequence(lit(0), count - 1, lit(COPIES_PER_BATCH)))
        return transform(
            firsts,
            lambda first: struct(
                first.alias("first"),
                (least(first + COPIES_PER_BATCH, count) - 1).alias("last"),
            ),
        )

    return let(count, ranges)
