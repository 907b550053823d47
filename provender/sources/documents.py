"""Document-store exports: JSON lines, one document per line.

Exports are read with a declared schema (never inferred) so that a field's
type is fixed across files.  Extended-JSON wrappers that document stores use
for object ids and dates (``{"$oid": ...}``, ``{"$date": ...}``) are
unwrapped at any depth: ids become text, dates timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType


_OID = r'\{\s*"\$oid"\s*:\s*("[^"\\]*+(?:\\.[^"\\]*+)*+")\s*\}'
_DATE = r'\{\s*"\$date"\s*:\s*"([0-9-]+)[T ]([0-9:]+)(\.[0-9]+)?Z?"\s*\}'


def unwrapped(text: Column, fractions: bool = True) -> Column:
    """JSON text with wrapped ids and dates, at any depth, as plain strings.

    Dates become 'yyyy-MM-dd HH:mm:ss', with their fraction if ``fractions``.  No
    field name or schema is needed, and all other text stays as it is: quotes
    within a JSON string are escaped, so only real wrapper objects match.
    """
    return F.regexp_replace(F.regexp_replace(text, _OID, "$1"), _DATE, '"$1 $2$3"' if fractions else '"$1 $2"')


def read_document_export(spark: SparkSession, path: str, schema: StructType,
                         malformed: str = "FAILFAST", text: str | None = None) -> DataFrame:
    """Documents of ``schema`` from JSON lines at ``path``.

    ``malformed`` is the JSON reader mode: FAILFAST (default) stops on a bad
    line, PERMISSIVE keeps it with null fields.  ``text`` names a further column
    for the whole document as JSON text, fields outside the schema included.
    """
    lines = spark.read.text(path)
    parse = F.parse_json if malformed == "FAILFAST" else F.try_parse_json
    parsed = lines.select(parse(unwrapped(F.col("value"))).alias("v"), "value")
    cols = [unwrapped(F.col("value"), fractions=False).alias(text)] if text else []
    for field in schema.fields:
        path_ = f"$.{field.name}" if field.name.isidentifier() else f"$['{field.name}']"
        if isinstance(field.dataType, StringType):
            col = F.try_variant_get("v", path_, "string")
        elif isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            text = F.try_variant_get("v", path_, "string")
            col = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "").try_cast(field.dataType)
        else:
            col = F.try_variant_get("v", path_, field.dataType.simpleString())
        cols.append(col.alias(field.name))
    return parsed.select(*cols)
