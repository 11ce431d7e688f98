"""Parse the workload's raw record formats into typed columns.

Each parser returns a struct column with the typed fields plus ``ok``
(whether the record is readable), so callers can split good rows from the
quarantine with one filter and no second pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.timecols import millis_to_timestamp

# A whole-string match in Java regex syntax. ``\z`` is the absolute end: ``$``
# would also match before a trailing line terminator such as ``\r``.
INT_TEXT = r"^-?[0-9]+\z"

# A JSON number, as a whole string.
NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _int_field(raw: Column, sql_type: str = "int") -> tuple[Column, Column]:
    """A JSON integer, plain or quoted. Returns (value, readable)."""
    value = F.when(raw.rlike(INT_TEXT), raw.try_cast(sql_type))
    return value, raw.isNull() | value.isNotNull()


def _double_field(raw: Column) -> tuple[Column, Column]:
    """A JSON number, plain or quoted. Returns (value, readable)."""
    value = F.when(raw.rlike(NUMBER_TEXT), raw.try_cast("double"))
    return value, raw.isNull() | value.isNotNull()


def _string_field(member: Column) -> tuple[Column, Column]:
    """A JSON string. Returns (value, readable); other types are not readable."""
    kind = F.schema_of_variant(member)
    return (F.when(kind == "STRING", F.try_variant_get(member, "$", "string")),
            member.isNull() | kind.isin("STRING", "VOID"))


# Members whose JSON type matters are variants; the others are read as text.
ORDER_JSON = "provinceCode STRING, cityCode STRING, userId VARIANT, money STRING"
MALL_JSON = "userId VARIANT, timeStamp STRING, itemId STRING, moneyCost STRING"
POSITION_JSON = "user STRING, timestamp STRING, lng STRING, lat STRING, address STRING"
REPLY_JSON = "status STRING, regeocode VARIANT"


def _end_mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def json_fields(text: Column, schema: str) -> Column:
    """The costly step of reading one JSON object; ``json_object`` takes its result.

    Spark's JSON reader stops after the first value and ignores what follows.
    So the text is read as the first element of an array that ends with the
    text's own hash, which only comes out if the text is exactly one value.
    """
    framed = F.concat(F.lit("["), text, F.lit(',{"_end":"'), _end_mark(text), F.lit('"}]'))
    return F.from_json(framed, f"array<struct<{schema}, _end STRING>>", _STRICT)


def json_object(text: Column, parsed: Column) -> Column:
    """The members of ``text``; null unless it is one JSON object and nothing else."""
    return F.when((F.size(parsed) == 2) & (parsed[1]["_end"] == _end_mark(text)), parsed[0])


def parse_order_payload(payload: Column, members: Column | None = None) -> Column:
    """Order JSON ``{provinceCode, cityCode, userId, money}`` to typed fields.

    Codes are integers written plain or quoted; missing or null gives 0.
    ``userId`` is kept exactly as written; missing or null gives null.
    ``money`` is a number, plain or quoted; missing or null gives null.
    Any other value type, or text that is not one JSON object, is unreadable.
    ``members`` is the payload's ``json_object`` already held in a column, so
    that the JSON text is parsed once per row and not once per field.
    """
    members = json_object(payload, json_fields(payload, ORDER_JSON)) if members is None else members
    province, province_ok = _int_field(members["provinceCode"])
    city, city_ok = _int_field(members["cityCode"])
    money, money_ok = _double_field(members["money"])
    user, user_ok = _string_field(members["userId"])
    ok = members.isNotNull() & province_ok & city_ok & money_ok & user_ok
    return F.struct(
        F.coalesce(province, F.lit(0)).alias("province_code"),
        F.coalesce(city, F.lit(0)).alias("city_code"),
        user.alias("user_id"),
        money.alias("money"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def parse_mall_payload(payload: Column, members: Column | None = None) -> Column:
    """Mall order JSON ``{userId, timeStamp, itemId, moneyCost}``.

    ``itemId`` and ``timeStamp`` are required integers (plain or quoted);
    ``timeStamp`` is epoch seconds, so values above 10^11 are unreadable.
    ``moneyCost`` null or missing counts as 0.
    """
    members = json_object(payload, json_fields(payload, MALL_JSON)) if members is None else members
    item, item_ok = _int_field(members["itemId"])
    stamp, stamp_ok = _int_field(members["timeStamp"], "bigint")
    cost, cost_ok = _double_field(members["moneyCost"])
    user, user_ok = _string_field(members["userId"])
    ok = (members.isNotNull() & item_ok & stamp_ok & cost_ok & user_ok
          & item.isNotNull() & stamp.isNotNull() & (stamp <= F.lit(10**11)))
    return F.struct(
        user.alias("user_id"),
        stamp.alias("time_stamp"),
        item.alias("item_id"),
        F.coalesce(cost, F.lit(0.0)).alias("money_cost"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def parse_position_payload(payload: Column, members: Column | None = None) -> Column:
    """Vehicle position JSON ``{user, timestamp, lng, lat, address}``.

    Fields are read as written; only text that is not a JSON object is
    unreadable. ``timestamp`` is epoch seconds (plain or quoted integer).
    """
    members = json_object(payload, json_fields(payload, POSITION_JSON)) if members is None else members
    stamp = F.when(members["timestamp"].rlike(INT_TEXT), members["timestamp"].try_cast("bigint"))
    return F.struct(
        members["user"].alias("user"),
        stamp.alias("ts"),
        members["lng"].alias("lng"),
        members["lat"].alias("lat"),
        members["address"].alias("address"),
        members.isNotNull().alias("ok"),
    )


def parse_word_line(line: Column, parsed: Column | None = None) -> Column:
    """Socket text ``WORD_EPOCHMS``.

    ``word`` is the text before the first ``_`` exactly as written and must be
    non-empty; the time field runs to the next ``_`` or the end and must be an
    optional minus and ASCII digits that fit a BIGINT.
    """
    sep = F.instr(line, "_")
    word = F.when(sep > 0, F.substring(line, F.lit(1), sep - 1))
    after = F.when(sep > 0, line.substr(sep + 1, F.length(line)))
    time_text = F.substring_index(after, "_", 1)
    ts_ms = F.when(time_text.rlike(INT_TEXT), time_text.try_cast("bigint"))
    ok = (sep > 0) & (F.length(word) > 0) & ts_ms.isNotNull()
    return F.struct(
        word.alias("word"),
        ts_ms.alias("ts_ms"),
        millis_to_timestamp(ts_ms).alias("ts"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


SENSOR_TIME = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_sensor_line(line: Column, parsed: Column | None = None) -> Column:
    """Socket text ``DEVICE_TEMP_yyyy/MM/dd HH:mm:ss`` (UTC wall time).

    Fields after the third are ignored; the device must be non-empty and the
    temperature an integer that fits INT (999 and negatives are readings).
    ``parsed`` may hold ``F.split(line, "_")`` already.
    """
    parts = F.split(line, "_") if parsed is None else parsed
    device = F.get(parts, 0)
    temp_text = F.get(parts, 1)
    time_text = F.get(parts, 2)
    temp = F.when(temp_text.rlike(INT_TEXT), temp_text.try_cast("int"))
    ts = F.when(time_text.rlike(SENSOR_TIME),
                F.try_to_timestamp(time_text, F.lit("yyyy/MM/dd HH:mm:ss")))
    ok = (F.size(parts) >= 3) & (F.length(device) > 0) & temp.isNotNull() & ts.isNotNull()
    return F.struct(
        device.alias("device"),
        temp.alias("temp"),
        ts.alias("ts"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def geocoder_reply_fields(body: Column, members: Column | None = None) -> Column:
    """Top-level ``status`` and ``regeocode.formatted_address`` of a reply.

    The address is null unless ``regeocode`` is an object whose own
    ``formatted_address`` member is a non-empty string. ``members`` may hold
    the body's ``json_object`` already, so it is read once per row.
    """
    members = json_object(body, json_fields(body, REPLY_JSON)) if members is None else members
    address, _ = _string_field(F.try_variant_get(members["regeocode"], "$.formatted_address", "variant"))
    return F.struct(members["status"].alias("status"),
                    F.when(address != "", address).alias("formatted_address"))


def parse_csv_fields(line: Column, n_fields: int) -> Column:
    """Split one CSV line into ``n_fields`` string fields.

    Double-quoted fields may hold commas, and a doubled quote inside quotes is
    one quote. Missing trailing fields are null; present empty fields are
    empty strings.
    """
    schema = ", ".join(f"f{i} STRING" for i in range(n_fields))
    return F.from_csv(line, schema, {
        "quote": '"', "escape": '"', "nullValue": "\u0000",
        "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    })
