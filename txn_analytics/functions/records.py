"""From topic records to typed transactions, and back.

The path of a record is ``decode_payload -> parse_transactions -> cast_event_time``; the
result is a *typed row*: the six transaction fields with the event time as a timestamp,
plus whatever envelope columns the caller kept (usually ``partition`` and ``offset``).
``encode_records`` is the inverse, from typed rows to a topic key and value.

Every step is a projection over built-in expressions, so no row leaves the JVM.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_analytics.functions.timefmt import utc_text_iso, utc_text_trimmed
from txn_analytics.schema import TRANSACTION_FIELDS, WIRE_SCHEMA, require_columns

# Envelope columns kept by default: together they identify a record.
RECORD_ID = ("partition", "offset")

# The event-time layouts that name an instant: date, then T or a space, then a clock, an
# optional fraction and an optional zone (Z or +hh:mm / -hh:mm). Anything else is not a time.
EVENT_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _present(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [n for n in names if n in df.columns]


def decode_payload(envelope: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """Keep each record's value as UTF-8 text in a column ``json`` (NULL stays NULL).

    The text is kept exactly; ``keep`` names the envelope columns carried along.
    """
    require_columns(envelope, "value")
    return envelope.select(*_present(envelope, keep), F.col("value").cast("string").alias("json"))


def one_json_array(text: Column, schema: T.ArrayType) -> Column:
    """The text's JSON values as an array. Read on its own, a text may go on after its first
    value unnoticed; inside brackets, anything after it is an error or a second element.

    A bracket of the text's own could close the array early and hide what follows. A text with
    one must therefore also be a whole member of an object that goes on after it.
    """
    options = {"allowSingleQuotes": "false"}
    followed = F.get_json_object(F.concat(F.lit('{"text":'), text, F.lit(',"end":1}')), "$.end") == "1"
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, options)
    return F.when(~text.contains("]") | followed, values)


def parse_transactions(decoded: DataFrame, json_col: str = "json") -> DataFrame:
    """Parse JSON text leniently against the six-field schema and flatten it.

    Every row survives. Member names match case-sensitively, unknown members are ignored,
    a number in a text field becomes its JSON text, and an amount that is not a 32-bit JSON
    integer becomes NULL on its own. Text that is not one JSON object gives six NULLs.
    """
    require_columns(decoded, json_col)
    others = [c for c in decoded.columns if c != json_col]
    # One parse per record: expanding the parsed struct through a generator keeps the
    # optimizer from splitting it into a separate JSON parse for every extracted field.
    objects = one_json_array(F.col(json_col), T.ArrayType(WIRE_SCHEMA))
    single = F.transform(F.array(objects), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))
    return decoded.select(*others, F.inline(single))


def event_time(text: Column) -> Column:
    """The instant named by an event-time text, or NULL.

    Only the layouts of ``EVENT_TIME_PATTERN`` count; text without a zone is UTC. The
    fraction is cut to microseconds. Impossible dates give NULL instead of an error.
    """
    with_zone = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def cast_event_time(parsed: DataFrame, col: str = "timestamp") -> DataFrame:
    """Replace the event-time text by a timestamp; no row is dropped."""
    require_columns(parsed, col)
    return parsed.withColumn(col, event_time(F.col(col)))


def typed_rows(envelope: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """Decode, parse and cast topic records: the typed rows every report starts from."""
    return cast_event_time(parse_transactions(decode_payload(envelope, keep)))


def all_fields_null() -> Column:
    """True when a typed row carries no field at all (junk, ``{}``, NULL payloads)."""
    return reduce(operator.and_, [F.col(f).isNull() for f in TRANSACTION_FIELDS])


def audit_line(
    user: Column, product_type: Column, event_type: Column, category: Column, amount: Column,
    ts: Column,
) -> Column:
    """Non-NULL fields joined by ``' | '``; the time in UTC without trailing zeros."""
    return F.concat_ws(
        " | ", user, product_type, event_type, category, amount.cast("string"), utc_text_trimmed(ts)
    )


def format_audit_line(typed: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """One audit text line per typed row, in a column ``line``.

    NULL fields are skipped, so later fields shift left and an all-NULL row gives ''.
    Nothing is escaped: the line is for people, not for parsing back.
    """
    require_columns(typed, *TRANSACTION_FIELDS)
    line = audit_line(*[F.col(f) for f in TRANSACTION_FIELDS])
    return typed.select(*_present(typed, keep), line.alias("line"))


def payload_json() -> Column:
    """The JSON text a producer writes for a typed row: six members in order, no spaces."""
    return F.to_json(
        F.struct(
            F.col("user"),
            F.col("productType"),
            F.col("eventType"),
            F.col("category"),
            F.col("amount"),
            utc_text_iso(F.col("timestamp")).alias("timestamp"),
        )
    )


def encode_records(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed transactions to topic records: ``key`` = user and ``value`` = JSON, as UTF-8 bytes.

    ``keep`` names further columns to carry along.
    """
    require_columns(typed, *TRANSACTION_FIELDS, *keep)
    return typed.select(
        *keep, F.col("user").cast("binary").alias("key"), payload_json().cast("binary").alias("value")
    )
