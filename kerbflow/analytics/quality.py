"""Data quality profiling for the streams: message fields, column statistics and late arrivals."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
    map_keys,
    nanvl,
    octet_length,
    posexplode,
    regexp_replace,
    reverse,
    sha2,
    size,
    struct,
    substr,
    try_validate_utf8,
    when,
)

from kerbflow.functions.clock import MINUTE, slot_number, utc_date
from kerbflow.operators.frames import single_row, union_datasets, union_all
from kerbflow.operators.wire import with_parsed_json
from kerbflow.schemas import STREAMS, TICK_COLUMNS

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Maps a JSON value's first character to its type, after all strings have been prefixed with "s".
_KINDS_BY_INITIAL = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_LONGEST_TEXT_TO_SHUFFLE = 64


def profile_topic_fields(messages: DataFrame) -> DataFrame:
    """Profile each topic's top-level fields by JSON type, flagging those ``declared`` in its schema.

    Messages that are not a complete JSON object are skipped. For duplicate keys, the last value is used.
    """
    # Prefix strings before parsing; otherwise "3" and 3 are indistinguishable when read as text.
    prefixed_json = regexp_replace(
        try_validate_utf8("msg_value"), _JSON_STRING, '"s$1"'
    )
    parsed = with_parsed_json(
        messages.withColumn("marked", prefixed_json), column="marked"
    )
    entries = parsed.withColumn("names_backwards", reverse(map_keys("record"))).select(
        "topic", "received_at", "names_backwards", posexplode("record")
    )
    is_last = col("pos") == size("names_backwards") - array_position(
        "names_backwards", col("key")
    )
    json_type = when(col("value").isNull(), "null")
    for first_char, type_name in _KINDS_BY_INITIAL.items():
        json_type = json_type.when(col("value").startswith(first_char), type_name)

    is_declared = lit(False)
    for stream in STREAMS:
        is_declared |= (col("topic") == stream.topic) & col("field_name").isin(
            *stream.wire_types
        )
    return (
        entries.filter(is_last)
        .groupBy(
            "topic",
            substr("key", lit(2)).alias("field_name"),
            json_type.otherwise("number").alias("json_kind"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("declared", is_declared)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null, exact distinct and empty counts, maximum length and range in one scan per table.

    Supports string, numeric and timestamp columns. Metrics that do not apply to a column's type are null.
    """
    unpivoted = union_all(
        _unpivot_values(name, table) for name, table in tables.items()
    )
    column_key = ["dataset", "column_name", "is_text"]
    value_counts = unpivoted.groupBy(
        *column_key, "text", "length", "number", "instant"
    ).agg(F.sum("copies").alias("copies"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    is_null = col("text").isNull() & col("number").isNull() & col("instant").isNull()
    number = nanvl("number", lit(None))
    profile = value_counts.groupBy(*column_key).agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(is_null).alias("null_rows"),
        count_if(~is_null).alias("distinct_values"),
        when(col("is_text"), count_rows_where(col("length") == 0)).alias("empty_rows"),
        F.max("length").alias("max_length"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )
    return profile.drop("is_text")


def _unpivot_values(dataset: str, table: DataFrame) -> DataFrame:
    """Unpivot ``table`` to one row per value. Long strings are hashed, as they are only compared for equality."""

    def build_value_struct(name: str, dtype: str) -> Column:
        field_types = {"text": "string", "number": "double", "instant": "timestamp"}
        target_type = dtype if dtype in field_types.values() else "double"
        return struct(
            lit(name).alias("column_name"),
            lit(dtype == "string").alias("is_text"),
            *(
                (col(name) if field_type == target_type else lit(None))
                .cast(field_type)
                .alias(field)
                for field, field_type in field_types.items()
            ),
        )

    # Add a zero-weight placeholder row so that an empty table's columns still appear in the profile.
    placeholder = single_row(table.sparkSession).select(lit(0).alias("copies"))
    weighted_rows = union_all([table.withColumn("copies", lit(1)), placeholder])
    unpivoted = weighted_rows.select(
        "copies",
        inline(array(*(build_value_struct(*column) for column in table.dtypes))),
    )
    is_long = octet_length("text") >= _LONGEST_TEXT_TO_SHUFFLE
    return unpivoted.withColumns(
        {
            "dataset": lit(dataset),
            "length": length("text"),
            "text": when(is_long, sha2("text", 256)).otherwise(col("text")),
        }
    )


def count_late_arrivals(
    tables: Mapping[str, DataFrame],
    delay_minutes: Sequence[int] = (2, 10, 60),
    interval: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Replay each table's arrivals in micro-batches and count the rows each watermark delay would drop per day.

    The watermark's running maximum event time is computed over one row per batch, not over individual records.
    """
    batch = slot_number("received_at", interval).alias("batch")
    arrivals = union_datasets(
        tables, *TICK_COLUMNS, batch, utc_date("received_at").alias("arrival_date")
    )
    preceding_window = (
        Window.partitionBy("dataset")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_event_times = arrivals.groupBy("dataset", "batch").agg(
        F.max(F.max("event_time")).over(preceding_window).alias("frontier")
    )

    def is_late(minutes: int) -> Column:
        return col("event_time") <= col("frontier") - minutes * MINUTE

    per_device = (
        arrivals.join(max_event_times, ["dataset", "batch"])
        .groupBy("dataset", "arrival_date", "device_id")
        .agg(
            count("*").alias("row_count"),
            count_if(col("event_time").isNull()).alias("untimed_rows"),
            array(*(count_if(is_late(minutes)) for minutes in delay_minutes)).alias(
                "late"
            ),
        )
    )
    late_counts_by_delay = explode(
        map_from_arrays(lit(list(delay_minutes)), "late")
    ).alias("delay_minutes", "late_rows")
    return (
        per_device.select("*", late_counts_by_delay)
        .groupBy("dataset", "delay_minutes", "arrival_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("untimed_rows").alias("untimed_rows"),
            F.sum("late_rows").alias("late_rows"),
            count(when(col("late_rows") > 0, col("device_id"))).alias("late_devices"),
        )
    )
