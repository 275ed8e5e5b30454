"""Column expressions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, struct, transform


def is_finite_vector(vector: Column) -> Column:
    """Return true if the vector is non-null and has no null, NaN or infinite components."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the long ``floor(scale * x)``, computed in double precision."""
    return transform(vector, lambda x: floor(x.cast("double") * scale))


def as_sparse(vector: Column) -> Column:
    """Convert a dense vector to its non-zero ``(term, weight)`` entries, where ``term`` is the component index."""
    entries = transform(
        vector,
        lambda weight, index: struct(index.alias("term"), weight.alias("weight")),
    )
    return F.filter(entries, lambda entry: entry["weight"] != 0)
