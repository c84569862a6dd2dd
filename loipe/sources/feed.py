"""Validate landed feed responses, select the latest per key, and parse their records.

A response table has one row per delivery: `payload_id`, the request keys, `fetched_at` and the
JSON `body`. Rows with the same `payload_id` are duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from loipe.codes import FEED_NULL_TOKEN
from loipe.functions.text import whole
from loipe.operators.joins import semi_join, anti_join
from loipe.scratch import materialise
from loipe.sources import schemas

# Rejection reasons for invalid responses.
NO_BODY = "no_body"
NOT_JSON = "not_json"
WRONG_SHAPE = "wrong_shape"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RECORDS_FIELD = "Results"
_HEADER_FIELD = "Competition"
_END_FIELD = "_end"


@dataclass(frozen=True)
class Endpoint:
    """The tables, request keys and response format of a feed endpoint.

    The body is an array of records or, if `enveloped`, an object with that array in `Results`
    and the `header`, if any, in `Competition`. A `paged` response consists of all rows with the
    same key and fetch timestamp.
    """

    landed_table: str
    stored_table: str
    keys: tuple[str, ...]
    record: StructType
    enveloped: bool = False
    header: StructType | None = None
    paged: bool = False

    def record_list(self, record_type: DataType) -> Column:
        """Parse the records of a valid `body` into an array of `record_type`."""
        if not self.enveloped:
            return F.from_json("body", ArrayType(record_type), _STRICT_JSON)
        envelope_schema = StructType(
            [StructField(_RECORDS_FIELD, ArrayType(record_type))]
        )
        return F.from_json("body", envelope_schema, _STRICT_JSON)[_RECORDS_FIELD]


EVENTS = Endpoint(
    "event_payloads", "raw_events", ("season_id",), schemas.EVENT_RECORD, paged=True
)
COMPETITIONS = Endpoint(
    "competition_payloads",
    "raw_competitions",
    ("event_id",),
    schemas.COMPETITION_RECORD,
)
RESULTS = Endpoint(
    "result_payloads",
    "raw_results",
    ("race_id",),
    schemas.RESULT_RECORD,
    enveloped=True,
    header=schemas.RESULT_HEADER,
)
SPLITS = Endpoint(
    "split_payloads",
    "raw_splits",
    ("race_id", "type_id"),
    schemas.SPLIT_RECORD,
    enveloped=True,
)
ENDPOINTS = (EVENTS, COMPETITIONS, RESULTS, SPLITS)


def validate_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Add `reason` (null for valid responses), `record_count` and, if applicable, `header`.

    A valid body is parsed once, and only for its structure. Spark's JSON reader stops after the
    first value and would accept trailing text, so the body is wrapped in an array and followed by
    a sentinel element holding the body's hash. The parser must reach that sentinel.
    """
    sentinel_field = StructField(_END_FIELD, LongType())
    body = F.get("_outline", 0)
    sentinel = F.get("_outline", 1)
    if endpoint.enveloped:
        fields = [StructField(_RECORDS_FIELD, ArrayType(StructType())), sentinel_field]
        fields += (
            [StructField(_HEADER_FIELD, endpoint.header)] if endpoint.header else []
        )
        parsed = _parse_body_with_suffix(f'{{"{_END_FIELD}":%d}}', StructType(fields))
        records = body[_RECORDS_FIELD]
    else:
        parsed = _parse_body_with_suffix(
            f'[{{"{_END_FIELD}":%d}}]', ArrayType(StructType([sentinel_field]))
        )
        records, sentinel = body, F.get(sentinel, 0)

    is_valid = (
        (F.size("_outline") == 2)
        & (sentinel[_END_FIELD] == F.xxhash64("body"))
        & F.forall(records, lambda record: record.isNotNull())
    )
    derived_columns = {"record_count": F.array_size(records)}
    if endpoint.header:
        is_valid &= body[_HEADER_FIELD].isNotNull()
        derived_columns["header"] = body[_HEADER_FIELD]
    # Exploding a one-element array stops the optimiser from inlining the parse at every reference.
    return (
        responses.withColumn("_outline", F.explode(F.array(parsed)))
        .withColumns(
            {
                "reason": F.when(is_valid, F.lit(None)).otherwise(_rejection_reason()),
                **derived_columns,
            }
        )
        .drop("_outline")
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by `payload_id`, finding duplicate ids first to avoid shuffling other bodies."""
    counts = responses.groupBy("payload_id").count()
    duplicate_ids = materialise(counts.filter("count > 1").drop("count"))
    deduplicated = semi_join(responses, duplicate_ids).dropDuplicates(["payload_id"])
    return anti_join(responses, duplicate_ids).unionByName(deduplicated)


def filter_valid_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the responses with a well-formed body, including duplicates."""
    return (
        validate_responses(responses, endpoint)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def get_rejected_responses(
    validated: DataFrame, endpoint: Endpoint, *extra_columns: str
) -> DataFrame:
    """Return the responses that failed validation, in a schema shared by all endpoints."""
    return validated.filter(F.col("reason").isNotNull()).select(
        F.lit(endpoint.landed_table).alias("source"),
        "payload_id",
        F.col(endpoint.keys[0]).alias("request_key"),
        "fetched_at",
        "reason",
        *extra_columns,
    )


@dataclass(frozen=True)
class ResponseSelection:
    """The latest valid response per key and the rejected responses, both deduplicated."""

    chosen: DataFrame
    rejected: DataFrame


def select_latest_responses(
    responses: DataFrame, endpoint: Endpoint, with_bodies: bool = True
) -> ResponseSelection:
    """Select the latest valid response per key by `fetched_at`, breaking ties by `payload_id`.

    For paged endpoints, select the latest non-empty pages. The input is scanned once, and partial
    aggregation emits only each task's latest body per key, so frequently polled keys do not cause
    skew. Set `with_bodies=False` to null out the bodies when only the headers are needed.
    """
    is_valid = F.col("reason").isNull()
    # Valid responses reduce to one per key; invalid responses and pages are only deduplicated.
    dedup_key = F.when(~is_valid | F.lit(endpoint.paged), F.col("payload_id"))
    latest_response = F.max_by(F.struct("*"), F.struct("fetched_at", "payload_id"))
    deduplicated = materialise(
        validate_responses(responses, endpoint)
        .withColumn("body", F.when(is_valid & F.lit(with_bodies), F.col("body")))
        .groupBy(*endpoint.keys, dedup_key)
        .agg(latest_response.alias("newest"))
        .select("newest.*")
    )
    selected = deduplicated.filter(is_valid).drop("reason")
    if endpoint.paged:
        pages = selected.filter(F.col("record_count") > 0)
        latest_fetches = pages.groupBy(*endpoint.keys).agg(
            F.max("fetched_at").alias("fetched_at")
        )
        selected = semi_join(pages, latest_fetches)
    return ResponseSelection(selected, get_rejected_responses(deduplicated, endpoint))


def records(
    responses: DataFrame,
    endpoint: Endpoint,
    *passthrough_columns: Column | str,
    extra_fields: bool = False,
) -> DataFrame:
    """Explode valid responses into one row per record.

    Each row has `passthrough_columns`, a 1-based `record_no` and every declared field as a string.
    Strings and numbers keep their original text, booleans become 'True' or 'False', and null or
    missing fields become 'None'. Undeclared fields are skipped or, with `extra_fields`, collected
    in a map keyed by their unmodified source names. Nested values are serialised as compact JSON.
    """
    read_schema = StructType(
        [
            StructField(
                field.name, VariantType() if _may_be_boolean(field) else StringType()
            )
            for field in endpoint.record
        ]
    )
    record_types = {"_r": read_schema}
    if extra_fields:
        record_types["_texts"] = MapType(StringType(), StringType())
        record_types["_values"] = MapType(StringType(), VariantType())
    record_arrays = (
        endpoint.record_list(data_type).alias(name)
        for name, data_type in record_types.items()
    )
    parsed = responses.select(*passthrough_columns, *record_arrays)
    passthrough_names = parsed.columns[: -len(record_types)]
    exploded = parsed.select(
        *passthrough_names,
        F.posexplode(F.arrays_zip(*record_types)).alias("_at", "_record"),
    )
    return exploded.select(*passthrough_names, "_at", "_record.*").select(
        *passthrough_names,
        (F.col("_at") + 1).alias("record_no"),
        *(_to_stored_string(field) for field in endpoint.record),
        *([_extract_extra_fields(endpoint.record)] if extra_fields else []),
    )


def _extract_extra_fields(record_schema: StructType) -> Column:
    """Collect undeclared fields into a map of strings.

    Parsing as strings preserves nested key order; parsing as variants distinguishes booleans from
    the strings "true" and "false".
    """

    def format_value(name: Column, text: Column) -> Column:
        is_string = F.schema_of_variant(F.try_element_at("_values", name)).eqNullSafe(
            "STRING"
        )
        is_boolean = text.isin("true", "false") & ~is_string
        return F.when(is_boolean, F.initcap(text)).otherwise(
            F.coalesce(text, F.lit(FEED_NULL_TOKEN))
        )

    undeclared_fields = F.map_filter(
        "_texts", lambda name, text: ~name.isin(record_schema.names)
    )
    return F.transform_values(undeclared_fields, format_value).alias(
        schemas.EXTRA_FIELDS
    )


def _may_be_boolean(field: StructField) -> bool:
    return isinstance(field.dataType, BooleanType)


def _to_stored_string(field: StructField) -> Column:
    value = F.col(f"_r.`{field.name}`")
    if _may_be_boolean(field):
        text = value.cast("string")
        value = F.when(
            F.schema_of_variant(value) == "BOOLEAN", F.initcap(text)
        ).otherwise(text)
    return F.ifnull(value, F.lit(FEED_NULL_TOKEN)).alias(
        schemas.column_name(field.name)
    )


def _parse_body_with_suffix(sentinel_format: str, element_type: DataType) -> Column:
    suffix = F.format_string(f",{sentinel_format}]", F.xxhash64("body"))
    return F.from_json(
        F.concat(F.lit("["), "body", suffix), ArrayType(element_type), _STRICT_JSON
    )


def _rejection_reason() -> Column:
    """Return the rejection reason for a body that failed structural validation."""
    trailing_elements = F.slice(_parse_body_with_suffix('"%d"', StringType()), 2, 2)
    is_json = trailing_elements == F.array(F.xxhash64("body").cast("string"))
    is_blank = F.col("body").isNull() | F.col("body").rlike(whole(r"(?U)\s*"))
    return F.when(is_blank, NO_BODY).when(is_json, WRONG_SHAPE).otherwise(NOT_JSON)
