"""Strict parsing and lossless serialization of messages that contain a single JSON object."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    lit,
    to_json,
    try_validate_utf8,
    when,
)

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Sentinel appended to every message before parsing. Its value is random so that a message cannot spoof it.
SENTINEL_FIELD = "_end"
_SENTINEL_VALUE = secrets.token_hex(8)

_COMMON_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?\z"
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d{1,9})?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
# Epoch-second bounds for the years 1 to 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def parse_values(message: Column | str, object_type: str) -> Column:
    """Parse a message as an array of JSON objects terminated by a sentinel.

    ``from_json`` stops after the first value and returns the same result for a malformed object as for ``{}``.
    Wrapping the message in an array forces it to consume the whole input, still in a single pass.
    ``object_type`` is a map of strings, or a struct that has the string field :data:`SENTINEL_FIELD`.
    """
    suffix = f',{{"{SENTINEL_FIELD}":"{_SENTINEL_VALUE}"}}]'
    text = concat(lit("["), try_validate_utf8(message), lit(suffix))
    return from_json(text, f"array<{object_type}>", _READ_OPTIONS)


def extract_single_object(values: Column) -> Column:
    """Return the object from :func:`parse_values`, or null unless the message was exactly one complete object."""
    return when(get(values, 1)[SENTINEL_FIELD] == _SENTINEL_VALUE, get(values, 0))


def strict_time(text: str, message: str, field: str) -> Column:
    """Parse a timestamp from the column ``text``, which holds the message's ``field`` as a string.

    Accepts ISO-8601 (UTC unless it has an offset) or unquoted integer epoch seconds. Anything else becomes null.
    """

    def extract_group(group: int, default: str) -> str:
        return f"coalesce(nullif(regexp_extract({text}, r'{_ISO_TIMESTAMP_PATTERN}', {group}), ''), '{default}')"

    normalized = f"concat({extract_group(1, '')}, 'T', {extract_group(2, '00:00')}, {extract_group(3, ':00')}, {extract_group(4, 'Z')})"
    # Fast path: most timestamps have no zone, and diffing from the epoch avoids a time zone lookup per row.
    epoch_micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', try_cast({text} AS timestamp_ntz))"
    return expr(f"""
        CASE
            WHEN {text} RLIKE r'{_COMMON_TIMESTAMP_PATTERN}' THEN timestamp_micros({epoch_micros})
            WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN try_cast({normalized} AS timestamp)
            WHEN exists({_numeric_literals_sql(message, field)}, sent -> sent = {text})
                AND try_cast({text} AS bigint) BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}
                THEN timestamp_seconds(try_cast({text} AS bigint))
        END
    """)


def text_as_sent(text: str, message: str, field: str) -> Column:
    """Restore the original formatting of ``field``, parsed into the column ``text``. The parser turns 1.50 into 1.5."""
    is_float = rf"contains({text}, '.') AND ascii({text}) >= ascii('-') AND {text} RLIKE r'^-?\d+\.[\dE-]+\z'"
    matches = f"filter({_numeric_literals_sql(message, field)}, sent -> try_cast(sent AS double) = try_cast({text} AS double))"
    return expr(
        f"if({is_float}, coalesce(try_element_at({matches}, -1), {text}), {text})"
    )


def _numeric_literals_sql(message: str, field: str) -> str:
    """Build SQL that extracts the unquoted numeric literals for ``field`` from the raw message."""
    return rf"""regexp_extract_all(CAST({message} AS string), r'"\Q{field}\E"\s*:\s*(-?\d[\d.eE+-]*)')"""


def encode_object(record: Column) -> Column:
    """Serialize a struct as UTF-8 JSON, with explicit nulls and microsecond-precision UTC timestamps."""
    return to_json(record, _WRITE_OPTIONS).cast("binary")
