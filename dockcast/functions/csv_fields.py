"""Split CSV lines whose header varies from row to row.

``from_csv`` requires a single schema for all rows, but each ride file has its own columns. A quote starts a
quoted field only at the beginning of the field, and embedded quotes are escaped by doubling. All quantifiers
are possessive to avoid backtracking and stack overflows on long lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_PARTS = rf'(?:"({_QUOTED_CONTENT})")?([^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted string fields."""
    terminated = concat(line, lit(","))
    quoted_parts, bare_parts = (
        regexp_extract_all(terminated, lit(_FIELD_PARTS), group) for group in (1, 2)
    )
    fields = zip_with(
        quoted_parts,
        bare_parts,
        lambda quoted, bare: concat(replace(quoted, lit('""'), lit('"')), bare),
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(_WELL_FORMED_LINE)
