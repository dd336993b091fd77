"""Parsing of a JSON Lines file of business documents, one field at a time.

A line becomes a VARIANT, from which each field is taken if it has the expected type. So one odd field
is NULL while the rest of its document loads, where a reader with a declared schema would drop or blank
the whole line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import strip_line

TEXTS = ["business_id", "name", "full_address", "city", "state"]
NUMBERS = ["latitude", "longitude"]


def _typed(document: str, field: str, spark_type: str, kinds: str) -> Column:
    """A field of a VARIANT column, NULL unless its own type matches the pattern ``kinds``."""
    value = F.try_variant_get(document, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value).rlike(f"^({kinds})"), F.try_variant_get(document, f"$.{field}", spark_type))


def parse_business_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` as the typed business columns with ``reason`` and ``line``.

    ``reason`` is NULL when the line is loaded; only other lines keep their text. It is ``blank``,
    ``not_json`` (cut off, or followed by more), ``not_an_object`` or ``no_business_id``.
    """
    text = strip_line(F.col("line"))
    # The parser stops behind the first complete value. In a list with a last element of its own, a line that
    # holds one value and nothing else comes first and that element second.
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    read = lines.select("line_no", "line", text.alias("text"), whole.alias("whole"))
    alone = F.try_variant_get("whole", "$[1]", "int").isNotNull() & F.try_variant_get("whole", "$[2]", "variant").isNull()
    read = read.select("*", F.try_variant_get("whole", "$[0]", "variant").alias("document"), F.coalesce(alone, F.lit(False)).alias("alone"))
    fields = read.select(
        "line_no", "line", "text", "alone", F.schema_of_variant("document").startswith("OBJECT").alias("object"),
        *[_typed("document", c, "string", "STRING").alias(c) for c in TEXTS],
        _typed("document", "categories", "array<string>", "ARRAY").alias("categories"),
        *[_typed("document", c, "double", "BIGINT|DECIMAL|DOUBLE|FLOAT").alias(c) for c in NUMBERS])
    reason = (F.when(F.coalesce(F.length("text"), F.lit(0)) == 0, "blank").when(~F.col("alone"), "not_json")
              .when(~F.coalesce("object", F.lit(False)), "not_an_object").when(F.col("business_id").isNull(), "no_business_id"))
    return fields.select("line_no", *TEXTS, "categories", *NUMBERS, reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"))
