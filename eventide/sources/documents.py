"""JSON documents of mixed shape: loading, typing against a superset schema, encoding.

A document is accepted when its text parses as a single JSON object. Each field of the
superset schema takes the document's value only when the JSON type fits: strings for text
fields, numbers for doubles (integers widen), integral numbers for longs, booleans,
arrays of strings, objects. Absent fields, explicit nulls and values of another JSON type
become null while the document is kept. Text is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from eventide.sources.schemas import CATALOGUE_FIELDS


def _json_type(v: Column, field: str) -> Column:
    """The JSON type name of ``field`` in variant ``v`` (null when absent)."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _is_kind(v: Column, kind: str) -> Column:
    """Whether a parsed variant is an ``OBJECT`` or ``ARRAY`` (false for invalid text)."""
    return F.coalesce(F.schema_of_variant(v).startswith(f"{kind}<"), F.lit(False))


def is_json_text(text: Column, kind: str | None = "OBJECT") -> Column:
    """Whether JSON text is exactly one object or array, or one value of any ``kind`` if that is None
    (surrounding white space allowed).

    The parser stops after the first value. The text must therefore also parse as the one element
    of an array and as the value of a field, which more text would break.
    """
    alone = [F.try_parse_json(F.concat(F.lit(low), text, F.lit(high))) for low, high in (("[", "]"), ('{"d":', "}"))]
    is_one = alone[0].isNotNull() & alone[1].isNotNull()
    return _is_kind(F.try_parse_json(text), kind) & is_one if kind else is_one


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def typed_fields(doc: Column, schema: StructType = CATALOGUE_FIELDS) -> list[Column]:
    """Columns of ``schema`` read from JSON text ``doc`` under the strict type rules."""
    v = F.try_parse_json(doc)
    parsed = F.from_json(doc, schema)
    out = []
    for field in schema.fields:
        value = parsed[field.name]
        if isinstance(field.dataType, StringType):
            value = F.when(_json_type(v, field.name) == "STRING", value)
        elif isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StringType):
            value = F.when(_json_type(v, field.name).isin("ARRAY<STRING>", "ARRAY<VOID>"), value)
        elif isinstance(field.dataType, DoubleType):  # the parser also takes texts such as "NaN"
            value = F.when(_json_type(v, field.name) != "STRING", value)
        elif isinstance(field.dataType, StructType):
            for inner in field.dataType.fields:
                if isinstance(inner.dataType, DoubleType):
                    is_text = F.coalesce(_json_type(v, f"{field.name}.{inner.name}") == "STRING", F.lit(False))
                    value = F.when(is_text, value.withField(inner.name, F.lit(None).cast("double"))).otherwise(value)
        out.append(value.alias(field.name))
    return out


def load_json_documents(feed: DataFrame, doc_col: str = "doc", keep: list[str] | None = None,
                        schema: StructType = CATALOGUE_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Split a feed of JSON text into typed documents and quarantined lines.

    Returns ``(documents, quarantine)``: documents carry ``keep`` columns plus the schema's
    fields; the quarantine keeps ``keep`` columns and the original text as ``text``.
    """
    keep = keep or []
    accept_repeated_keys(feed.sparkSession)
    checked = feed.withColumn("_is_object", is_json_text(F.col(doc_col)))
    documents = (checked.where(F.col("_is_object"))
                 .select(*keep, *typed_fields(F.col(doc_col), schema)))
    quarantine = (checked.where(~F.col("_is_object"))
                  .select(*keep, F.col(doc_col).alias("text")))
    return documents, quarantine


def key_presence(doc: Column, key: str) -> Column:
    """Whether a JSON object's text carries ``key`` at all (null-valued keys count)."""
    return F.variant_get(F.try_parse_json(doc), f"$.{key}", "variant").isNotNull()


def json_type_of(doc: Column, key: str) -> Column:
    """JSON type name of ``key`` in the object text ``doc``; null when absent."""
    return _json_type(F.try_parse_json(doc), key)


def encode_documents(df: DataFrame, columns: list[str] | None = None) -> Column:
    """JSON text of the given columns (all by default) as one object per row.

    Timestamps are written with full microsecond precision, so decoding with the same
    schema gives back exactly the stored values; nulls are omitted.
    """
    return F.to_json(F.struct(*(columns or df.columns)), {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    })


def decode_documents(doc: Column, schema: StructType) -> Column:
    """Parse JSON text written by ``encode_documents`` back into a struct of ``schema``."""
    return F.from_json(doc, schema, {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    })
