"""JSON parsing and serialization that match the service's behavior."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tertulia.functions.logic import ColumnOrName
from tertulia.model.table import to_ddl

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(
    df: DataFrame, output_col: str, text: ColumnOrName, fields: Mapping[str, str]
) -> DataFrame:
    """Parse ``fields`` from ``text`` into struct ``output_col``; null unless it is one JSON object.

    ``from_json`` alone returns partial results for truncated input and ignores trailing content.
    To detect both, the text is wrapped in an array and followed by a sentinel element. The sentinel
    only parses as the second element if the text is exactly one value, and it cannot be forged
    because it contains the text's hash. A field of the wrong type is null; others are unaffected.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<{to_ddl(fields)}, _seal bigint>>", _STRICT
    )
    # Use explode as an optimization barrier so the text is parsed once. Otherwise, Catalyst would
    # inline the expression into every downstream filter.
    parsed_with_checksum = struct(parsed.alias("pair"), checksum.alias("seal"))
    parsed_df = df.withColumn(output_col, explode(array(parsed_with_checksum)))
    pair = col(f"{output_col}.pair")
    is_valid = (array_size(pair) == 2) & (
        get(pair, 1)["_seal"] == col(f"{output_col}.seal")
    )
    return parsed_df.withColumn(
        output_col, when(is_valid, get(pair, 0).dropFields("_seal"))
    )


def json_object(*fields: ColumnOrName) -> Column:
    """Serialize ``fields`` as a compact JSON object, preserving field order and nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
