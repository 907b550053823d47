"""Document helpers: JSON envelopes for staged documents and payload parsing.

Everything here is a column expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DataType, MapType, StructType, TimestampNTZType, TimestampType,
)

from provender import schemas

WHOLE_SECONDS = "yyyy-MM-dd HH:mm:ss"


def format_ts_whole_seconds(c: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss', fractions dropped."""
    return F.date_format(c, WHOLE_SECONDS)


def format_ts_with_fraction(c: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss', plus '.ffffff' when it has a fraction."""
    micros = F.unix_micros(c.cast("timestamp")) % F.lit(1_000_000)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.date_format(c, WHOLE_SECONDS),
                 F.when(micros != 0, F.format_string(".%06d", micros)).otherwise(F.lit(""))))


def _timestamps_as_text(c: Column, dtype: DataType, fmt) -> Column:
    """Rewrite every timestamp leaf under ``c`` to text with ``fmt``."""
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return fmt(c)
    if isinstance(dtype, StructType):
        if not any(_has_timestamp(f.dataType) for f in dtype.fields):
            return c
        rebuilt = F.struct(*[_timestamps_as_text(c[f.name], f.dataType, fmt).alias(f.name)
                             for f in dtype.fields])
        return F.when(c.isNull(), F.lit(None)).otherwise(rebuilt)
    if isinstance(dtype, ArrayType) and _has_timestamp(dtype.elementType):
        return F.transform(c, lambda e: _timestamps_as_text(e, dtype.elementType, fmt))
    if isinstance(dtype, MapType) and _has_timestamp(dtype.valueType):
        return F.transform_values(c, lambda _, v: _timestamps_as_text(v, dtype.valueType, fmt))
    return c


def _has_timestamp(dtype: DataType) -> bool:
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return True
    if isinstance(dtype, StructType):
        return any(_has_timestamp(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _has_timestamp(dtype.elementType)
    if isinstance(dtype, MapType):
        return _has_timestamp(dtype.valueType)
    return False


def document_json(df: DataFrame, columns: list[str] | None = None,
                  keep_fractions: bool = False) -> Column:
    """The row (or ``columns`` of it) as one JSON object text.

    Every column appears by name with nulls kept, nested structs and arrays
    become objects and arrays, non-ASCII text is written unescaped and
    decimals are numbers.  Timestamps become 'yyyy-MM-dd HH:mm:ss' text, with
    the fraction dropped unless ``keep_fractions`` is set (then it is added
    only when non-zero).
    """
    fmt = format_ts_with_fraction if keep_fractions else format_ts_whole_seconds
    names = columns or df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    doc = F.struct(*[_timestamps_as_text(F.col(n), fields[n], fmt).alias(n) for n in names])
    return F.to_json(doc, {"ignoreNullFields": "false"})


def envelope(df: DataFrame, key: str, version: Column, keep_fractions: bool = False,
             columns: list[str] | None = None, keep_doc: bool = True) -> DataFrame:
    """Wrap each row as ``(object_id, object_value, update_ts[, doc])``.

    ``doc`` keeps the typed row next to its JSON text so that later layers
    read columns (with nested-column pruning) instead of parsing text, and
    keep the full sub-second precision the text drops.
    """
    names = columns or df.columns
    out = df.select(
        F.col(key).cast("string").alias("object_id"),
        document_json(df, names, keep_fractions).alias("object_value"),
        version.alias("update_ts"),
        F.struct(*[F.col(n) for n in names]).alias("doc"),
    )
    return out if keep_doc else out.drop("doc")


def json_object_is_valid(text: Column) -> Column:
    """True when ``text`` parses as a JSON object (not an array or scalar)."""
    parsed = F.try_parse_json(text)
    return parsed.isNotNull() & (F.schema_of_variant(parsed).startswith("OBJECT"))


# The part of a payload that says what an order earned and spent in bonuses.
BONUS_DDL = "struct<order_id:string,product_payments:array<struct<product_id:string,bonus_payment:string,bonus_grant:string>>>"
_TRANSACTION_DDL = ("struct<order_id:string,user_id:string,product_payments:array<struct<"
                    "product_id:string,price:string,quantity:string,product_cost:string,"
                    "bonus_payment:string,bonus_grant:string>>>")


def parse_bonus_transactions(events: DataFrame) -> DataFrame:
    """One typed row per product payment of valid ``bonus_transaction`` events.

    Output: event_id, event_ts, order_id, user_id, position, product_id,
    quantity, price, product_cost, bonus_payment, bonus_grant.  Each payload
    is parsed once; numeric leaves are read as text, so quoted numbers
    ("20.00") and bare numbers parse to the same value, and absent or
    non-numeric fields are null.  Payloads that are not a JSON object, and
    empty or missing payment arrays, give no rows.
    """
    return transaction_payments(parsed_transactions(events))


def parsed_transactions(events: DataFrame, ddl: str = _TRANSACTION_DDL) -> DataFrame:
    """One row per valid ``bonus_transaction`` event: event_id, event_ts, payload ``p`` with the fields of ``ddl``."""
    parsed = F.try_variant_get(F.try_parse_json(F.col("event_value")), "$", ddl)
    # Filters on an exploded column stay above it; on a plain one each would parse the text again.
    return (events
            .where(F.col("event_type") == "bonus_transaction")
            .select(F.col("id").alias("event_id"), "event_ts", F.explode(F.array(parsed)).alias("p"))
            .where(F.col("p").isNotNull()))


def transaction_payments(transactions: DataFrame) -> DataFrame:
    """One typed row per product payment of parsed transactions."""
    return (transactions
            .select("event_id", "event_ts",
                    F.col("p.order_id").alias("order_id"),
                    F.trim(F.col("p.user_id")).try_cast("bigint").alias("user_id"),
                    F.posexplode("p.product_payments").alias("position", "pay"))
            .select("event_id", "event_ts", "order_id", "user_id",
                    F.col("position").cast("int").alias("position"),
                    F.col("pay.product_id").alias("product_id"),
                    _whole_number(F.col("pay.quantity")).alias("quantity"),
                    _decimal_text(F.col("pay.price"), "decimal(19,5)").alias("price"),
                    _decimal_text(F.col("pay.product_cost"), "decimal(19,5)").alias("product_cost"),
                    _decimal_text(F.col("pay.bonus_payment"), "decimal(19,5)").alias("bonus_payment"),
                    _decimal_text(F.col("pay.bonus_grant"), "decimal(19,5)").alias("bonus_grant")))


def bonus_amounts(payments: Column) -> Column:
    """The product and typed bonus amounts of each parsed product payment."""
    return F.transform(payments, lambda pay: F.struct(
        pay["product_id"].alias("product_id"),
        *[_decimal_text(pay[name], "decimal(19,5)").alias(name) for name in ("bonus_payment", "bonus_grant")]))


def _decimal_text(c: Column, to: str) -> Column:
    return F.trim(c).try_cast(to)


def _whole_number(c: Column) -> Column:
    """An int from text such as ``2`` or ``2.0``; null if it has a fraction."""
    value = F.trim(c).try_cast("decimal(19,5)")
    return F.when(value == F.floor(value), value.try_cast("int"))


def malformed_event_reason(events: DataFrame) -> Column:
    """Why a bonus transaction cannot be loaded, or null when it can."""
    def reason(parsed: Column) -> Column:
        is_type = lambda path, kind: F.try_variant_get(parsed, path, kind).isNotNull()
        return (F.when(~is_type("$", "map<string,variant>"), F.lit("malformed_json"))
                .when(~is_type("$.order_id", "string"), F.lit("no_order_id"))
                .when(~is_type("$.product_payments", "array<variant>"), F.lit("no_payments")))
    # As the only element of an array, the payload is parsed once for all conditions.
    return F.transform(F.array(F.try_parse_json(F.col("event_value"))), reason)[0]
