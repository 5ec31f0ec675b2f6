"""Column expressions that decode start-up log messages.

A message value is valid when it is exactly one JSON object (RFC 8259) whose
``ts`` is absent, null, a JSON integer or a string of an optional ``-`` and
digits that fits in 64 bits. Decoding is one Jackson pass per row inside
whole-stage code: the value is wrapped as ``[value]`` and parsed as an array of
one log struct. The wrapping turns trailing text (``{...} x``, ``{...}{...}``)
into a parse error and exposes arrays, scalars and JSON ``null`` as
non-objects, which a plain ``from_json`` would accept or flatten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven string fields of a start-up log, in record order; ``ts`` follows.
LOG_STRING_FIELDS = [
    "mid", "uid", "appid", "area", "os", "ch", "logType", "vs",
    "logDate", "logHour", "logHourMinute",
]
LOG_FIELDS = LOG_STRING_FIELDS + ["ts"]

# ``ts`` is read as text so that both 1772... and "1772..." decode. The parser renders
# other JSON values anew; ``parse_unusual_log`` keeps their text where that makes a difference.
_LOG_ARRAY_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(name, T.StringType()) for name in LOG_FIELDS])
)

# Strict RFC 8259 parsing: no single quotes, comments, unquoted names,
# NaN/Infinity, leading zeros, raw control characters or odd escapes.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Largest |epoch ms| whose microsecond value still fits in 64 bits.
MAX_EPOCH_MS = 9_223_372_036_854_775

INTEGER_TEXT = r"^-?[0-9]+\z"


# An object set behind the value before parsing. It is found as the second of
# two elements only if the value is a whole JSON value and nothing more.
END_MARK = "end-of-message"


def parse_log_value(value: Column) -> Column:
    """Parse ``value`` as ``array<struct<log fields>>``, with the end mark behind it."""
    wrapped = F.concat(F.lit("["), value, F.lit(f',{{"mid":"{END_MARK}"}}]'))
    return F.from_json(wrapped, _LOG_ARRAY_SCHEMA, STRICT_JSON_OPTIONS)


# JSON values by their outer form. The possessive loops keep the matcher from recursing over long messages.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NESTED = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING})*+[\]}}]'
# Objects and arrays may lie this deep in each other for their text to be kept.
MAX_DEPTH = 30
for _ in range(MAX_DEPTH - 1):
    _NESTED = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|{_NESTED})*+[\]}}]'
_FIELD = rf'\s*+({_STRING})\s*+:\s*+({_STRING}|[^\s"\[\]{{}},:]++|{_NESTED})\s*+'
_WHOLE_OBJECT = rf"^\s*+\{{(?:{_FIELD},?+)++\}}\s*+\z"
# A value whose text the parser may change: an object, an array, a fraction, an exponent or -0.
_UNUSUAL_VALUE = r':\s*+(?:[\[{]|-0|-?+[0-9]++[.eE])'
# Such a value of a log field, whose name may hold escapes. It takes longer to look for, so it comes second.
_UNUSUAL_FIELD = rf'(?:"(?:{"|".join(LOG_FIELDS)})|\\u00[^"]*+)"\s*+{_UNUSUAL_VALUE}'


def parse_unusual_log(value: Column) -> Column:
    """The log struct of a JSON object with the exact text of values that are not strings, such as ``1.50``.

    Null where the parser's own rendering is exact, and for objects nested deeper than ``MAX_DEPTH``. ``value`` must
    be known to be one JSON object. Its outer values are set in quotes as they stand and then parsed as strings.
    """
    def quoted(text: Column) -> Column:
        for plain, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return F.concat(F.lit('"'), text, F.lit('"'))

    field = F.lit(rf"\G[{{,\s]*+{_FIELD}")
    fields = F.zip_with(
        F.regexp_extract_all(value, field, F.lit(1)), F.regexp_extract_all(value, field, F.lit(2)),
        lambda name, text: F.concat(name, F.lit(":"), F.when(text.startswith('"') | (text == "null"), text).otherwise(quoted(text))))
    strings = F.concat(F.lit("[{"), F.array_join(fields, ","), F.lit("}]"))
    return F.when(value.rlike(_UNUSUAL_VALUE) & value.rlike(_UNUSUAL_FIELD) & value.rlike(_WHOLE_OBJECT),
                  F.get(F.from_json(strings, _LOG_ARRAY_SCHEMA, STRICT_JSON_OPTIONS), 0))


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` is exactly one JSON object.

    ``parsed`` is ``parse_log_value(value)``. Text after the object breaks the
    array's syntax, ends the array before the end mark, or adds an element.
    """
    return (
        value.isNotNull()
        & parsed.isNotNull()
        & (F.size(parsed) == 2)
        & F.get(parsed, 0).isNotNull()
        & F.coalesce(F.get(parsed, 1)["mid"] == END_MARK, F.lit(False))
    )


def integer_text_to_long(text: Column) -> Column:
    """``text`` as a 64-bit integer when it is an optional '-' and digits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(T.LongType()))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp; null where it cannot be represented."""
    return F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))
