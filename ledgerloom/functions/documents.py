"""Strict JSON parsing and field extraction.

``from_json`` accepts single quotes and trailing text, and coerces any value to a string if the
schema asks for one. Response bodies are often truncated or have an unexpected schema, so they are
parsed to ``variant`` instead, which preserves value types and distinguishes a JSON null from a
missing key.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end of document"

# Maps each Spark type to a regex matching the variant types accepted for it.
_VARIANT_TYPES = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "boolean": "^BOOLEAN",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def parse_document(text: Column) -> Column:
    """Parse JSON text to a variant, or null if invalid, as a generator of exactly one value per row.

    The parser stops after the first complete value. Parsing ``[text, sentinel]`` and checking that
    the sentinel is the second element rules out trailing content. Using a generator prevents the
    optimizer from repeating the parse in every filter on the document.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            extract_text(pair, "$[1]") == _END_SENTINEL, extract_variant(pair, "$[0]")
        )

    return F.explode_outer(F.transform(F.array(wrapped), unwrap))


def extract_variant(document: Column, path: str) -> Column:
    """Extract the variant at ``path``. A JSON null is preserved; a missing key gives SQL null."""
    return F.try_variant_get(document, path, "variant")


def extract_text(document: Column, path: str) -> Column:
    """Extract the value at ``path``, cast to a string; null for a JSON null or a missing key."""
    return F.try_variant_get(document, path, "string")


def has_type(value: Column, spark_type: str) -> Column:
    """Check whether a variant is a string, bigint, boolean or double. Any number matches double."""
    return F.schema_of_variant(value).rlike(_VARIANT_TYPES[spark_type])


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def extract_typed_value(document: Column, path: str, spark_type: str) -> Column:
    """Extract the value at ``path``, or null if it is missing or has a different type."""
    value = extract_variant(document, path)
    return F.when(
        has_type(value, spark_type), F.try_variant_get(value, "$", spark_type)
    )


def extract_typed_fields(
    document: Column, schema: Mapping[str, tuple[str, str]]
) -> list[Column]:
    """Extract one strictly typed column per entry of a ``{column: (path, type)}`` schema."""
    return [
        extract_typed_value(document, *field).alias(name)
        for name, field in schema.items()
    ]
