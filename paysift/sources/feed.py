"""Decoding responses of the transaction feed.

Each fetch stores its HTTP status and the response body, which should be a
JSON array of transaction objects. Bodies are parsed with ``try_parse_json``
into Spark's VARIANT type, which keeps each value's JSON kind, so a number
sent as text can be told apart from a number. Malformed bodies parse to NULL
and are reported rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.schema import MONEY_FIELDS, TEXT_FIELDS, TRANSACTION_FIELDS, WHOLE_FIELDS
from paysift.session import spread

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# A plain decimal number written as text, e.g. "123.45": no sign words, exponent or separators.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_numeric_kind(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def parsed_payload(feed: DataFrame) -> DataFrame:
    """Successful fetches with their body parsed; ``body`` is NULL when malformed.

    The parser stops after the first value, so text behind it would go unnoticed. The
    payload must therefore also parse inside an object and inside an array, and be the
    array's only element. Of a repeated key, the last value counts.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = F.col("payload")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    single = F.size(F.try_variant_get(alone, "$", "array<variant>")) == 1
    return spread(feed.filter(F.col("http_status") == 200)).withColumn(
        "body", F.when(single, F.try_variant_get(member, "$.v", "variant"))
    )


def _typed_fields(elements: DataFrame, keep: list[str]) -> DataFrame:
    """Type the ten transaction fields of the variant object ``_obj``.

    Every field is pulled out once with its JSON kind, then typed; the
    one-row generator keeps the optimizer from repeating the extraction at
    each use.
    """
    shape = ", ".join(f"`{n}`: variant" for n in TRANSACTION_FIELDS)
    fields = elements.select(
        *keep, F.try_variant_get(F.col("_obj"), "$", f"struct<{shape}>").alias("_f")
    )
    kinds = fields.select(
        *keep,
        *[F.col(f"_f.{n}").alias(f"_v_{n}") for n in TRANSACTION_FIELDS],
        *[_kind(F.col(f"_f.{n}")).alias(f"_k_{n}") for n in TRANSACTION_FIELDS],
    )
    kinds = kinds.select(F.inline(F.array(F.struct(*[F.col(c) for c in kinds.columns]))))
    typed = []
    for name in TRANSACTION_FIELDS:
        v, kind = F.col(f"_v_{name}"), F.col(f"_k_{name}")
        if name in TEXT_FIELDS:
            c = F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        elif name in WHOLE_FIELDS:
            # Decimals come normalized (12.0 is stored as 12), so a whole decimal
            # has no point in its text; a double is whole when it equals its floor.
            text = F.try_variant_get(v, "$", "string")
            d = F.try_variant_get(v, "$", "double")
            c = (
                F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))
                .when(kind.startswith("DECIMAL") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
                .when(
                    kind.isin("DOUBLE", "FLOAT") & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18)),
                    d.cast("bigint"),
                )
            )
        else:
            c = F.when(_is_numeric_kind(kind), F.try_variant_get(v, "$", "double"))
            if name == "amount":
                s = F.try_variant_get(v, "$", "string")
                c = c.when((kind == "STRING") & s.rlike(_PLAIN_DECIMAL), s.try_cast("double"))
        typed.append(c.alias(name))
    return kinds.select(*keep, *typed)


def decode_feed_batches(feed: DataFrame) -> DataFrame:
    """One typed row per transaction object in each successful response.

    Fields bind by exact name; extra fields are ignored. A missing field, a
    JSON null or a value of the wrong kind gives NULL; an amount sent as text
    holding a plain decimal number is read as that number; ``step`` and
    ``isFraud`` must be whole numbers. Text is kept exactly, type included.
    ``position`` is 1-based within the response array.
    """
    bodies = parsed_payload(feed).filter(_kind(F.col("body")).startswith("ARRAY"))
    elements = bodies.select(
        "batch_id",
        F.posexplode(F.try_variant_get(F.col("body"), "$", "array<variant>")).alias("_pos", "_obj"),
    ).filter(_kind(F.col("_obj")).startswith("OBJECT"))
    elements = elements.select("batch_id", (F.col("_pos") + 1).cast("bigint").alias("position"), "_obj")
    return _typed_fields(elements, ["batch_id", "position"])


def decode_responses(feed: DataFrame) -> DataFrame:
    """Records and undecodable bodies of successful responses in one pass over the payloads.

    ``kind`` is ``'record'`` for each transaction object (typed as in
    :func:`decode_feed_batches`) and ``'bad'`` for each body that is missing
    or not a well-formed JSON array (with ``reason`` and ``payload_chars`` as
    in :func:`bad_feed_payloads`). Each payload is parsed once, which is what
    a stream feeding several outputs needs.
    """
    parsed = parsed_payload(feed)
    is_array = F.coalesce(_kind(F.col("body")).startswith("ARRAY"), F.lit(False))
    # What holds for a whole body is found before its records are dealt out, so no record carries the body along.
    bodies = parsed.select(
        "batch_id",
        "fetched_at",
        F.length("payload").cast("bigint").alias("payload_chars"),
        F.col("payload").isNull().alias("_missing"),
        is_array.alias("_is_array"),
        F.when(is_array, F.try_variant_get(F.col("body"), "$", "array<variant>")).alias("_objs"),
    )
    exploded = bodies.select(
        "batch_id", "fetched_at", "payload_chars", "_missing", "_is_array", F.posexplode_outer("_objs").alias("_pos", "_obj")
    )
    is_record = F.col("_is_array") & F.coalesce(
        _kind(F.col("_obj")).startswith("OBJECT"), F.lit(False)
    )
    kept = exploded.filter(is_record | ~F.col("_is_array")).select(
        F.when(is_record, F.lit("record")).otherwise(F.lit("bad")).alias("kind"),
        "batch_id",
        (F.col("_pos") + 1).cast("bigint").alias("position"),
        "fetched_at",
        F.when(~is_record, F.when(F.col("_missing"), F.lit("no_payload")).otherwise(F.lit("malformed"))).alias(
            "reason"
        ),
        F.when(~is_record, F.col("payload_chars")).alias("payload_chars"),
        "_obj",
    )
    return _typed_fields(kept, ["kind", "batch_id", "position", "fetched_at", "reason", "payload_chars"])


def bad_feed_payloads(feed: DataFrame) -> DataFrame:
    """Successful fetches whose body is missing or not a well-formed JSON array."""
    parsed = parsed_payload(feed)
    well_formed = _kind(F.col("body")).startswith("ARRAY")
    return parsed.filter(F.col("payload").isNull() | ~F.coalesce(well_formed, F.lit(False))).select(
        "batch_id",
        "fetched_at",
        F.when(F.col("payload").isNull(), F.lit("no_payload")).otherwise(F.lit("malformed")).alias("reason"),
        F.length("payload").cast("bigint").alias("payload_chars"),
    )


assert set(MONEY_FIELDS) | set(TEXT_FIELDS) | set(WHOLE_FIELDS) == set(TRANSACTION_FIELDS)


def _sql_number(field: str, text_allowed: bool) -> str:
    j = f"json_type(o, '$.{field}')"
    value = f"CAST(json_extract(o, '$.{field}') AS DOUBLE)"
    text = f"json_extract_string(o, '$.{field}')"
    out = f"CASE WHEN {j} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value}"
    if text_allowed:
        out += (
            f" WHEN {j} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
            f" THEN CAST({text} AS DOUBLE)"
        )
    return out + " END"


def _sql_whole(field: str) -> str:
    j = f"json_type(o, '$.{field}')"
    value = f"CAST(json_extract(o, '$.{field}') AS DOUBLE)"
    return (
        f"CASE WHEN {j} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.{field}') AS BIGINT)"
        f" WHEN {j} = 'DOUBLE' AND {value} = floor({value}) THEN CAST({value} AS BIGINT) END"
    )


def _sql_text(field: str) -> str:
    return f"CASE WHEN json_type(o, '$.{field}') = 'VARCHAR' THEN json_extract_string(o, '$.{field}') END"


def _sql_field(name: str) -> str:
    if name in TEXT_FIELDS:
        return _sql_text(name)
    if name in WHOLE_FIELDS:
        return _sql_whole(name)
    return _sql_number(name, text_allowed=(name == "amount"))


# DuckDB statement stating the decoded records of every successful response.
DECODE_FEED_BATCHES_SQL = (
    """
WITH ok AS (
  SELECT batch_id, CAST(payload AS JSON) AS j FROM feed_batches
  WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload)
    AND json_type(payload) = 'ARRAY'
), el AS (
  SELECT batch_id, CAST(e.key AS BIGINT) + 1 AS position, e.value AS o
  FROM ok, json_each(ok.j) AS e
  WHERE json_type(e.value) = 'OBJECT'
)
SELECT batch_id, position, """
    + ",\n       ".join(f"{_sql_field(n)} AS {n}" for n in TRANSACTION_FIELDS)
    + "\nFROM el\n"
)
