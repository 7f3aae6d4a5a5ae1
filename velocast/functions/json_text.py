"""JSON checks on raw document text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the JSON parser accept a repeated object key (the last value wins), as stores do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_valid_json(doc: Column) -> Column:
    """True when ``doc`` is one JSON text (RFC 8259); repeated object keys are allowed.

    The text is parsed as the one element of an array and as the value of a key.
    Text that closes the array early breaks the second parse, and text that closes
    the object early breaks the first.
    """
    options = {"columnNameOfCorruptRecord": "bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit('{"v":['), doc, F.lit("]}")), "v array<string>, bad string", options)
    value = F.from_json(F.concat(F.lit('{"v":'), doc, F.lit("}")), "v string, bad string", options)
    one = element["bad"].isNull() & value["bad"].isNull() & (F.size(element["v"]) == 1)
    return doc.isNotNull() & F.coalesce(one, F.lit(False))
