"""Column functions that render lists as text and parse them back.

Two text forms are used by the warehouse:

* JSON text for nested lists: every key of the schema is written, nulls
  as ``null``; non-ASCII characters stay raw UTF-8.
* Array text, the relational array literal ``{a,"b c"}``, for plain lists
  stored as one text category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_JSON_OPTIONS = {"ignoreNullFields": "false"}

# An element is quoted when it is empty, spells null in any case, or holds
# white space, a comma, a brace, a double quote or a backslash.
_NEEDS_QUOTES = r'^$|^[nN][uU][lL][lL]$|[\s,{}"\\]'


def json_text(col: Column | str) -> Column:
    """Serialise a list or struct to compact JSON text keeping null fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(c, _JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value.

    The parser stops behind the first value it finds.  Put into a list and
    into an object, text with anything behind its value fails one of them.
    """
    held = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))) for a, b in (("[", "]"), ('{"v":', "}"))]
    return held[0].isNotNull() & held[1].isNotNull()


def parse_json_text(col: Column | str, schema: DataType) -> Column:
    """Parse JSON text into ``schema``; malformed text fails the query.

    The texts ``null`` and ``NaN`` (as a serialised missing value) mean a
    missing list and give NULL instead of failing.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(c.isNull() | trimmed.isin("null", "NaN"), F.lit(None).cast(schema)).otherwise(
        F.from_json(F.when(is_json(c), c).otherwise(F.raise_error(F.concat(F.lit("malformed JSON text: "), c))), schema, {"mode": "FAILFAST"})
    )


def array_text(col: Column | str) -> Column:
    """Render a list as a relational array literal such as ``{a,"b c",NULL}``.

    Order, case and Unicode are kept, so a reordered list gives another
    text.  An empty list gives ``{}``; a null list gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col

    def element(x: Column) -> Column:
        as_text = x.cast("string")
        escaped = F.regexp_replace(as_text, r'(["\\])', r"\\$1")
        quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
        return F.when(x.isNull(), F.lit("NULL")).when(as_text.rlike(_NEEDS_QUOTES), quoted).otherwise(as_text)

    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("{"), F.array_join(F.transform(c, element), ","), F.lit("}"))
    )


def number_array_text(col: Column | str) -> Column:
    """Array text of a list of doubles, each in shortest round-trip form."""
    c = F.col(col) if isinstance(col, str) else col
    return array_text(F.transform(c, lambda x: x.cast("string")))


# An element of array text: quoted, with protected characters, or bare.
_QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ELEMENT = rf'{_QUOTED}|[^\s,{{}}"\\]++'


def parse_array_text(col: Column | str) -> Column:
    """The list that ``array_text`` rendered; text of another form fails the query.

    A bare ``NULL`` is a null element, and a null text a null list.
    """
    c = F.col(col) if isinstance(col, str) else col
    valid = c.rlike(rf"(?s)^\{{(?:(?:{_ELEMENT})(?:,(?:{_ELEMENT}))*+)?+\}}\z")
    checked = F.when(valid, c).otherwise(F.raise_error(F.concat(F.lit("malformed array text: "), F.substring(c, 1, 200))))

    def element(x: Column) -> Column:
        inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), r"(?s)\\(.)", "$1")
        return F.when(x.startswith('"'), inner).when(F.upper(x) != "NULL", x)

    found = F.regexp_extract_all(checked, F.lit(f"(?s)({_ELEMENT})"), F.lit(1))
    return F.when(c.isNotNull(), F.transform(found, element))
