"""Parsers for the three raw logs, each splitting records into typed rows and rejects.

A log row is ``seq, arrival_ts, line``.  Rows sharing a ``seq`` are copies of
one record (a re-landed stretch), so the typed and rejects outputs keep one
row per distinct ``seq``.  Equal lines under different ``seq`` are separate
records (resends) and are kept.

``parse_*`` adds the parsed columns and a ``reason`` column, NULL for valid
lines; it is a narrow projection with no shuffle.  ``*_records`` and
``*_rejects`` apply the one-row-per-``seq`` rule.  The de-duplication is
placed after parsing and projection, so its shuffle carries only the
columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.functions.text import strip_control, strict_int, strict_long
from panewise.operators.records import one_per_key

# Largest epoch second accepted as an event time: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECOND = 253402300799

BEHAVIOR_COLUMNS = ["seq", "arrival_ts", "user_id", "item_id", "category_id", "behavior", "ts"]
ACCESS_COLUMNS = ["seq", "arrival_ts", "ip", "user_id", "ts", "method", "url"]
ORDER_COLUMNS = ["seq", "arrival_ts", "order_id", "event_type", "tx_id", "ts"]
REJECT_COLUMNS = ["seq", "arrival_ts", "line", "reason"]


def _field(parts: Column, index: int) -> Column:
    return strip_control(F.get(parts, index))


def _epoch_seconds(text: Column) -> Column:
    value = strict_long(text)
    return F.when((value >= 0) & (value <= MAX_EPOCH_SECOND), value)


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The text of the first failing check, NULL when all pass."""
    expr = None
    for failed, text in reversed(checks):
        expr = F.when(failed, F.lit(text)) if expr is None else F.when(failed, F.lit(text)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- behaviour
# A whole valid behaviour line: five comma-separated fields (more are
# ignored); fields 1-3 and 5 are a signed integer with optional edge
# characters of code <= 32, field 4 is any text without a comma.
_EDGE = r"[\x00-\x20]*"
_INT = rf"{_EDGE}[+-]?[0-9]+{_EDGE}"
BEHAVIOR_LINE = rf"(?s)^{_INT},{_INT},{_INT},[^,]*,{_INT}(,.*)?$"


def parse_behavior_log(raw: DataFrame) -> DataFrame:
    """``user_id,item_id,category_id,behavior,epoch_seconds`` lines.

    Fields are split on commas (extra fields ignored) and lose edge characters
    of code <= 32.  Ids are integers in 64-bit range, the category in 32-bit
    range, and the time an epoch second in 0..253402300799.  The line's shape
    is checked with one anchored pattern, so numbers are only converted when
    they are digit strings.
    """
    parts = F.split(F.col("line"), ",", -1)
    shape_ok = F.coalesce(F.col("line").rlike(BEHAVIOR_LINE), F.lit(False))

    def number(i: int, kind: str) -> Column:
        return F.when(shape_ok, _field(parts, i).try_cast(kind))

    secs = number(4, "bigint")
    parsed = raw.select(
        "seq", "arrival_ts", "line",
        number(0, "bigint").alias("user_id"),
        number(1, "bigint").alias("item_id"),
        number(2, "int").alias("category_id"),
        _field(parts, 3).alias("behavior"),
        F.when((secs >= 0) & (secs <= MAX_EPOCH_SECOND), secs).alias("_secs"),
        shape_ok.alias("_shape_ok"),
    )
    valid = (F.col("_shape_ok") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
             & F.col("category_id").isNotNull() & F.col("_secs").isNotNull())
    return parsed.select(
        "seq", "arrival_ts", "line", "user_id", "item_id", "category_id", "behavior",
        F.timestamp_seconds("_secs").alias("ts"), valid.alias("valid"))


def valid_behavior_rows(raw: DataFrame) -> DataFrame:
    """The valid behaviour lines, typed, each copy of a record kept.

    Filtering on the line pattern first lets the numeric conversions that
    follow skip their own shape checks, so a filter over them stays cheap
    after Spark inlines the projection into it.
    """
    parts = F.split(F.col("line"), ",", -1)
    shaped = raw.where(F.col("line").rlike(BEHAVIOR_LINE))
    secs = _field(parts, 4).try_cast("bigint")
    typed = shaped.select(
        "seq", "arrival_ts",
        _field(parts, 0).try_cast("bigint").alias("user_id"),
        _field(parts, 1).try_cast("bigint").alias("item_id"),
        _field(parts, 2).try_cast("int").alias("category_id"),
        _field(parts, 3).alias("behavior"),
        secs.alias("_secs"))
    kept = typed.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                       & F.col("category_id").isNotNull()
                       & (F.col("_secs") >= 0) & (F.col("_secs") <= MAX_EPOCH_SECOND))
    return kept.select(*BEHAVIOR_COLUMNS[:-1], F.timestamp_seconds("_secs").alias("ts"))


def _behavior_reason(line: Column) -> Column:
    """Why a behaviour line is rejected (first failing rule)."""
    parts = F.split(line, ",", -1)
    return _first_reason([
        (line.isNull(), "null line"),
        (F.size(parts) < 5, "too few fields"),
        (strict_long(_field(parts, 0)).isNull(), "bad user_id"),
        (strict_long(_field(parts, 1)).isNull(), "bad item_id"),
        (strict_int(_field(parts, 2)).isNull(), "bad category_id"),
        (F.lit(True), "bad time"),
    ])


def behavior_records(raw: DataFrame, columns: list[str] | None = None,
                     where: Column | None = None) -> DataFrame:
    """Typed behaviour records, one per distinct ``seq`` with a valid line.

    ``columns`` (which must include ``seq``) and ``where`` narrow the output
    before the one-row-per-``seq`` step, so its shuffle carries only what the
    caller needs.
    """
    return _records(valid_behavior_rows(raw), BEHAVIOR_COLUMNS, columns, where, checked=True)


def behavior_rows(raw: DataFrame, columns: list[str], where: Column | None = None) -> DataFrame:
    """Valid behaviour rows *without* the one-row-per-``seq`` step.

    A re-landed record appears once per copy, so this is only for
    aggregates that ignore repeats (distinct users, distinct slots); it
    saves the shuffle of the de-duplication.
    """
    kept = valid_behavior_rows(raw)
    if where is not None:
        kept = kept.where(where)
    return kept.select(*columns)


def behavior_rejects(raw: DataFrame) -> DataFrame:
    bad = parse_behavior_log(raw).where(~F.col("valid"))
    return one_per_key(bad.select("seq", "arrival_ts", "line", _behavior_reason(F.col("line")).alias("reason")),
                       "seq")


def _records(parsed: DataFrame, all_columns: list[str], columns: list[str] | None,
             where: Column | None, checked: bool = False) -> DataFrame:
    columns = list(columns or all_columns)
    if "seq" not in columns:
        raise ValueError("record columns must include seq")
    kept = parsed if checked else parsed.where(F.col("valid"))
    if where is not None:
        kept = kept.where(where)
    return one_per_key(kept.select(*columns), "seq")


# ---------------------------------------------------------------- access log
_CLOCK = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_OFFSET = r"^[+-][0-9]{4}\z"


def parse_access_log(raw: DataFrame) -> DataFrame:
    """``ip user_id - dd/MM/yyyy:HH:mm:ss +hhmm [n] METHOD URL`` lines.

    Tokens are split at every single space (empty tokens count); a line has
    7 or 8 tokens.  The clock is local time at the line's own offset and is
    converted to UTC.  Method and URL are the last two tokens.
    """
    tokens = F.split(F.col("line"), " ", -1)
    n = F.size(tokens)
    clock, offset = F.get(tokens, 3), F.get(tokens, 4)
    clock_ok = F.coalesce(clock.rlike(_CLOCK), F.lit(False))

    def clock_part(start: int, length: int) -> Column:
        return F.substring(clock, start, length).try_cast("int")

    local = F.when(
        clock_ok & (clock_part(18, 2) <= 59),
        F.try_make_timestamp(clock_part(7, 4), clock_part(4, 2), clock_part(1, 2),
                             clock_part(12, 2), clock_part(15, 2), clock_part(18, 2), F.lit("UTC")))
    offset_ok = F.coalesce(offset.rlike(_OFFSET), F.lit(False))
    off_minutes = F.when(offset_ok, F.substring(offset, 4, 2).try_cast("int"))
    off_secs = (F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
                * (F.when(offset_ok, F.substring(offset, 2, 2).try_cast("int")) * 3600 + off_minutes * 60))
    offset_valid = offset_ok & (off_minutes < 60)
    method = F.get(tokens, n - 2)
    url = F.get(tokens, n - 1)
    parsed = raw.select(
        "seq", "arrival_ts", "line",
        F.get(tokens, 0).alias("ip"),
        F.get(tokens, 1).alias("user_id"),
        F.when(offset_valid, F.timestamp_micros(F.unix_micros(local) - off_secs.cast("bigint") * 1_000_000)).alias("ts"),
        method.alias("method"),
        url.alias("url"),
        n.alias("_n"),
        local.isNull().alias("_bad_clock"),
        (~offset_valid).alias("_bad_offset"),
    )
    reason = _first_reason([
        (F.col("line").isNull(), "null line"),
        (~F.col("_n").isin(7, 8), "wrong token count"),
        (F.col("_bad_clock"), "bad date or time"),
        (F.col("_bad_offset"), "bad offset"),
        (~F.coalesce(F.col("method").rlike(r"^[A-Za-z]+\z"), F.lit(False)), "bad method"),
        (~F.coalesce(F.col("url").startswith("/"), F.lit(False)), "bad url"),
    ])
    return parsed.select(*ACCESS_COLUMNS, "line", reason.alias("reason"), reason.isNull().alias("valid"))


def access_records(raw: DataFrame, columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    return _records(parse_access_log(raw), ACCESS_COLUMNS, columns, where)


def access_rejects(raw: DataFrame) -> DataFrame:
    bad = parse_access_log(raw).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return one_per_key(bad, "seq")


# ---------------------------------------------------------------- order log
ORDER_LINE = rf"(?s)^{_INT},[^,]*,[^,]*,{_INT}(,.*)?$"


def parse_order_log(raw: DataFrame) -> DataFrame:
    """``order_id,event_type,tx_id,epoch_seconds`` lines.

    Fields after the fourth are ignored; edge characters of code <= 32 are
    stripped; an empty ``tx_id`` stays the empty string.
    """
    parts = F.split(F.col("line"), ",", -1)
    shape_ok = F.coalesce(F.col("line").rlike(ORDER_LINE), F.lit(False))
    secs = F.when(shape_ok, _field(parts, 3).try_cast("bigint"))
    parsed = raw.select(
        "seq", "arrival_ts", "line",
        F.when(shape_ok, _field(parts, 0).try_cast("bigint")).alias("order_id"),
        _field(parts, 1).alias("event_type"),
        _field(parts, 2).alias("tx_id"),
        F.when((secs >= 0) & (secs <= MAX_EPOCH_SECOND), secs).alias("_secs"),
    )
    valid = F.col("order_id").isNotNull() & F.col("_secs").isNotNull()
    return parsed.select(
        "seq", "arrival_ts", "line", "order_id", "event_type", "tx_id",
        F.timestamp_seconds("_secs").alias("ts"), valid.alias("valid"))


def _order_reason(line: Column) -> Column:
    parts = F.split(line, ",", -1)
    return _first_reason([
        (line.isNull(), "null line"),
        (F.size(parts) < 4, "too few fields"),
        (strict_long(_field(parts, 0)).isNull(), "bad order_id"),
        (F.lit(True), "bad time"),
    ])


def order_records(raw: DataFrame, columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    return _records(parse_order_log(raw), ORDER_COLUMNS, columns, where)


def order_rejects(raw: DataFrame) -> DataFrame:
    bad = parse_order_log(raw).where(~F.col("valid"))
    return one_per_key(bad.select("seq", "arrival_ts", "line", _order_reason(F.col("line")).alias("reason")), "seq")


def rejects_of(parsed: DataFrame, log_name: str) -> DataFrame:
    """The invalid rows of a parsed log with the stored line and a reason."""
    bad = parsed.where(~F.col("valid"))
    if log_name == "behavior_log":
        reason = _behavior_reason(F.col("line"))
    elif log_name == "order_log":
        reason = _order_reason(F.col("line"))
    else:
        reason = F.col("reason")
    return bad.select("seq", "arrival_ts", "line", reason.alias("reason"))


LOGS = {
    "behavior_log": (parse_behavior_log, behavior_rejects),
    "access_log": (parse_access_log, access_rejects),
    "order_log": (parse_order_log, order_rejects),
}


def split_log(raw: DataFrame, log_name: str, columns: list[str]) -> DataFrame:
    """Every row of a raw log: ``valid``, the typed columns asked for, and the raw row as ``rejected`` if invalid."""
    parse, _ = LOGS[log_name]
    return parse(raw).select("valid", *columns,
                             F.when(~F.col("valid"), F.struct("seq", "arrival_ts", "line")).alias("rejected"))


def log_rejects(raw: DataFrame, log_name: str) -> DataFrame:
    """The invalid records of a raw log, one per ``seq``, each with a reason."""
    _, rejects = LOGS[log_name]
    return rejects(raw)
