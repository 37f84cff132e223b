"""Reading event records out of JSON text.

A record is one JSON object.  Its text is parsed once into a VARIANT and the
fields are read by their JSON type, so a number and a string of digits stay
distinguishable and keys are matched case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The misspelling is the established placeholder prefix of the identity tables.
PLACEHOLDER_PREFIX = "DEAFULT"

NANOS_PER_DAY = 86_400_000_000_000

# Field names of an event record.
EVENT_FIELDS = ("event_id", "account_id", "device_id", "created_at")


_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def accept_duplicate_keys(spark) -> None:
    """Let the JSON parser accept objects with a repeated key, keeping the
    last value as most JSON readers do.  Spark reads this session setting
    whenever it (re)builds a parse expression, including when it copies a
    plan for a self-join, so it is set on the session and left set."""
    if spark.conf.get(_DUPLICATE_KEYS, "false") != "true":
        spark.conf.set(_DUPLICATE_KEYS, "true")


def parse_select(df: DataFrame, *cols) -> DataFrame:
    """``df.select(*cols)`` for projections that parse JSON, with repeated
    keys accepted (see ``accept_duplicate_keys``)."""
    accept_duplicate_keys(df.sparkSession)
    return df.select(*cols)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, else null.

    ``try_parse_json`` stops after the first value and ignores what follows.  So
    the text is parsed as the first of two elements of an array.  The second is a
    hash of the text, which the text can't hold itself: only if it comes second
    and last did the first element end where the text does."""
    t = _col(text)
    mark = F.xxhash64(t).cast("string")
    parsed = F.array(F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]'))))
    whole = F.filter(parsed, lambda v: (F.try_variant_get(v, "$[1]", "string") == mark)
                     & (F.schema_of_variant(F.try_variant_get(v, "$[1]", "variant")) == "STRING")
                     & F.try_variant_get(v, "$[2]", "variant").isNull())
    return F.get(F.transform(whole, lambda v: F.try_variant_get(v, "$[0]", "variant")), F.lit(0))


def is_object(v: Column) -> Column:
    """True when the VARIANT ``v`` holds a JSON object (cheap: no field lookups)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _path(key: str) -> str:
    return "$." + key if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"


def field_variant(v: Column, key: str) -> Column:
    """The member ``key`` of object ``v`` as VARIANT; SQL null when absent."""
    return F.try_variant_get(v, _path(key), "variant")


def field_type(v: Column, key: str) -> Column:
    """JSON type name of member ``key``: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; SQL null when absent."""
    return F.schema_of_variant(field_variant(v, key))


def field_text(v: Column, key: str) -> Column:
    """Member ``key`` as text: a string verbatim, a number as its decimal
    text; null when absent or JSON null."""
    return F.try_variant_get(v, _path(key), "string")


def long_integer(text: Column, key: str) -> Column:
    """The digits of member ``key`` in the record's ``text`` when it is an integer.  A VARIANT
    turns integers of more than 38 digits into doubles."""
    digits = F.get_json_object(text, _path(key))
    return F.when(digits.rlike(r"\A-?[0-9]+\z"), digits)


def exact_text(v: Column, key: str, text: Column) -> Column:
    """``field_text`` that keeps all digits of integers of any length.  ``text``: the record's."""
    read = field_text(v, key)
    rounded = read.contains("E") & (field_type(v, key) == "DOUBLE")
    return F.when(rounded, F.coalesce(long_integer(text, key), read)).otherwise(read)


def field_epoch_ns(v: Column, key: str = "created_at") -> Column:
    """Member ``key`` as epoch nanoseconds when it is a JSON integer or a
    string of ASCII digits; null for any other value."""
    t = field_type(v, key)
    s = field_text(v, key)
    return (
        F.when(t == "BIGINT", F.try_variant_get(v, _path(key), "bigint"))
        .when((t == "STRING") & s.rlike(r"\A[0-9]+\z"), s.try_cast("bigint"))
    )


def created_at_form(v: Column, text: Column, key: str = "created_at") -> Column:
    """Classify the form of member ``key`` of a parsed object ``v`` with its ``text``:
    absent, null, integer, digit_string, other_string or other_type."""
    t = field_type(v, key)
    return (
        F.when(t.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when((t == "BIGINT") | t.rlike(r"^DECIMAL\((19|[2-9][0-9]|[1-9][0-9]{2}),0\)$"), F.lit("integer"))
        .when((t == "DOUBLE") & long_integer(text, key).isNotNull(), F.lit("integer"))
        .when((t == "STRING") & field_text(v, key).rlike(r"\A[0-9]+\z"), F.lit("digit_string"))
        .when(t == "STRING", F.lit("other_string"))
        .otherwise(F.lit("other_type"))
    )


def json_type_name(v: Column) -> Column:
    """JSON type of a VARIANT: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(v)
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity, without doubles."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def epoch_ns_to_timestamp(ns: Column | str) -> Column:
    """Epoch nanoseconds to TIMESTAMP_NTZ (UTC wall clock), floored to whole
    microseconds.  Integer arithmetic only: a double loses digits at 1e18."""
    return F.timestamp_add("MICROSECOND", floor_div(_col(ns), 1000), epoch_ntz())


def fill_missing_id(id_col: Column, surrogate: Column, prefix: str = PLACEHOLDER_PREFIX) -> Column:
    """The id itself, or ``prefix-surrogate`` when it is null.  Empty strings
    are real values and stay."""
    return F.coalesce(id_col, F.concat(F.lit(prefix + "-"), surrogate))


def person_key(account: Column, device: Column) -> Column:
    """Person id: the filled account and device ids joined with '-'."""
    return F.concat(account, F.lit("-"), device)


def record_columns(v: Column, raw_text: Column) -> dict[str, Column]:
    """Event columns of one parsed record ``v`` (an object VARIANT).

    Returns the fields as read (``account_id``/``device_id`` before filling,
    ``created_at_ns``) and the fact columns (``event_id``, ``cov_account_id``,
    ``con_device_id``, ``person_id``, ``created_at``).  A record without
    ``event_id`` is filled from a SHA-256 of its raw text, so equal texts get
    equal placeholders and different texts different ones.
    """
    event_id = exact_text(v, "event_id", raw_text)
    account = exact_text(v, "account_id", raw_text)
    device = exact_text(v, "device_id", raw_text)
    ns = field_epoch_ns(v, "created_at")
    surrogate = F.coalesce(event_id, F.sha2(raw_text, 256))
    cov = fill_missing_id(account, surrogate)
    con = fill_missing_id(device, surrogate)
    return {
        "event_id": event_id,
        "account_id": account,
        "device_id": device,
        "created_at_ns": ns,
        "cov_account_id": cov,
        "con_device_id": con,
        "person_id": person_key(cov, con),
        "created_at": epoch_ns_to_timestamp(ns),
    }


def records_of(text: Column | str) -> Column:
    """Array holding the parsed object VARIANT of ``text``, or an empty array
    when the text is not exactly one JSON object.  Exploding it parses the
    text once and keeps only records: a filter on the parsed value would be
    pushed below the projection and parse the text a second time."""
    return F.filter(F.array(strict_json(text)), is_object)


def with_records(df: DataFrame, text_col: str = "raw_events", var_col: str = "_record") -> DataFrame:
    """Keep the rows whose ``text_col`` is one JSON object and add ``var_col``,
    its parsed VARIANT."""
    return parse_select(df, "*", F.explode(records_of(F.col(text_col))).alias(var_col))


def real_id(c: Column | str) -> Column:
    """The id when it is a real value (neither null nor empty), else null."""
    c = _col(c)
    return F.when(c != F.lit(""), c)
