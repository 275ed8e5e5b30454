"""Normalised city and station keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, regexp_replace, when
from pyspark.sql.types import DecimalType

from dockcast.schema import MISSING_CITY, MISSING_STATION

_MAX_DIGITS = 18
_SPACE = r"\p{IsWhite_Space}"
# The lookbehind avoids rescanning a long run of inner whitespace from every position in it.
_OUTER_SPACE = rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def _allow_whitespace_padding(pattern: str) -> str:
    return rf"^{_SPACE}*+{pattern}{_SPACE}*+\z"


# Fast path: most ids are plain integers or names, so match those first and skip the other patterns.
_ALREADY_NORMALIZED = r"^(?:[1-9][0-9]*+|[A-Za-z][!-~]*+)\z"
_INTEGER = _allow_whitespace_padding(
    rf"(?:\+|(-))?0*+([1-9][0-9]{{0,{_MAX_DIGITS - 1}}})(?:\.0*+)?"
)
_ZERO = _allow_whitespace_padding(r"[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)?")
# Allow at most 19 significant digits so the decimal cast cannot round a fractional value to an integer.
_DIGIT_LIMIT_LOOKAHEAD = rf"(?=[0.]*+[0-9.]{{0,{_MAX_DIGITS + 1}}}[0.]*+[eE])"
_SCIENTIFIC = _allow_whitespace_padding(
    rf"([+-]?{_DIGIT_LIMIT_LOOKAHEAD}(?:[0-9]++\.?[0-9]*+|\.[0-9]++)[eE][+-]?0*[0-9]{{1,5}})"
)


def city_key(city: Column) -> Column:
    """Cast the city to a string, replacing null with a placeholder."""
    return coalesce(city.cast("string"), lit(MISSING_CITY))


def station_key(station_id: Column) -> Column:
    """Normalise a station id: ``7``, ``7.0``, ``007``, ``+7`` and ``0.7e1`` all become ``7``.

    Surrounding whitespace is trimmed, other text is left unchanged, and null becomes a placeholder.
    Numbers are never cast to double, because the loss of precision would make long ids collide.
    """
    text = station_id.cast("string")
    normalized = (
        when(text.rlike(_ALREADY_NORMALIZED), text)
        .when(text.rlike(_INTEGER), regexp_replace(text, _INTEGER, "$1$2"))
        .when(text.rlike(_ZERO), "0")
        .when(text.rlike(_SCIENTIFIC), _scientific_as_integer(text))
    )
    return coalesce(
        normalized, regexp_replace(text, _OUTER_SPACE, ""), lit(MISSING_STATION)
    )


def _scientific_as_integer(text: Column) -> Column:
    """Convert scientific notation to an integer string, or null if it is fractional or has too many digits."""
    number = regexp_extract(text, _SCIENTIFIC, 1).try_cast(
        DecimalType(2 * _MAX_DIGITS + 1, _MAX_DIGITS + 1)
    )
    integer_text = regexp_extract(number.cast("string"), r"^(-?[1-9][0-9]*)\.0+$", 1)
    return integer_text.try_cast("long").cast("string")
