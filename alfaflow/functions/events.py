"""Decoding of indicator-update messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from alfaflow.functions.parse import event_time, numeric_text, whole_number
from alfaflow.schemas import PAYLOAD_FIELDS

# A JSON number outside strings: what follows it holds only whole strings.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NUMBER = (r'(?<=[:,\[\s])(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,}\]])'
          rf'(?=[^"\\]*+(?:{_STRING}[^"\\]*+)*+$)')


def payload(data: Column | str) -> Column:
    """Struct of the five payload fields as text plus ``_corrupt``.

    A JSON string gives its content and a JSON number its text as written; a
    missing field or JSON null gives NULL.  A payload that is not one valid
    JSON object gives NULL fields and its full text in ``_corrupt``.  Parsing
    is Spark's native JSON reader, so it runs inside the scan stage.
    """
    text = F.col(data) if isinstance(data, str) else data
    # As the only element of an array, a payload cannot hide text after its end.
    quoted = F.concat(F.lit("["), F.regexp_replace(text, NUMBER, '"$1"'), F.lit("]"))
    found = F.from_json(quoted, T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])),
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    valid = F.coalesce((F.size(found) == 1) & F.get(found, F.lit(0)).isNotNull(), F.lit(False))
    return F.struct(*[F.when(valid, F.get(found, F.lit(0))[f]).alias(f) for f in PAYLOAD_FIELDS],
                    F.when(~valid, text).alias("_corrupt"))


def decode_messages(messages: DataFrame, data: str = "data") -> DataFrame:
    """Add the payload's text fields (and ``_corrupt``) as columns."""
    decoded = messages.withColumn("__payload", payload(data))
    return decoded.select(*messages.columns, *[F.col(f"__payload.{f}").alias(f)
                                              for f in (*PAYLOAD_FIELDS, "_corrupt")])


def typed_event_columns() -> dict[str, Column]:
    """Typed event fields from the text fields of a decoded payload."""
    return {
        "id_municipio": F.col("id_municipio"),
        "ano": whole_number("ano"),
        "taxa_alfabetizacao_evento": numeric_text("taxa_alfabetizacao"),
        "timestamp_evento": event_time("timestamp_evento"),
    }
