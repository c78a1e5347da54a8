"""Parse queue messages, whose inbound payloads contain batches of ratings as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.context import LOCAL_RUN_ID
from reeltally.model import BRONZE_RATINGS, DOUBLE, LONG, RATINGS_HEADER

INBOUND = "in"
OUTBOUND = "out"

CHANNEL_MISMATCH = "channel_mismatch"
BAD_PAYLOAD = "bad_payload"

# Parse elements as VARIANT first, so that a malformed value nulls only its own field.
PAYLOAD_SCHEMA = "ingestion_event STRUCT<run_id: STRING>, ratings ARRAY<VARIANT>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Allowed variant types per column type. A plain cast would accept "12" and true, and truncate 1.5.
_JSON_TYPES = {LONG: "^BIGINT", DOUBLE: "^(BIGINT|DECIMAL|DOUBLE)"}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed `body` and the rejection reason, `refusal` (null for accepted messages)."""
    # The JSON parser stops after the first value, so wrap the payload to detect trailing content.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1
    )
    is_valid_payload = is_single_value & F.col("body.ratings").isNotNull()
    rejection_reason = F.when(
        ~F.col("channel").eqNullSafe(INBOUND), CHANNEL_MISMATCH
    ).when(~is_valid_payload.eqNullSafe(True), BAD_PAYLOAD)
    parsed = messages.withColumn(
        "body", F.from_json("payload", PAYLOAD_SCHEMA, _STRICT_JSON)
    )
    body = F.when(F.col("body.ratings").isNull(), _declared_fields()).otherwise(
        F.col("body")
    )
    return parsed.withColumn("body", body).withColumn("refusal", rejection_reason)


def explode_ratings(parsed_messages: DataFrame) -> DataFrame:
    """Explode accepted messages into one typed row per rating, including invalid ratings."""

    def extract_field(name: str) -> Column:
        data_type = BRONZE_RATINGS.schema[name].dataType
        value = F.try_variant_get("col", f"$.{name}", "variant")
        has_valid_type = F.schema_of_variant(value).rlike(_JSON_TYPES[data_type])
        return F.when(has_valid_type, value.try_cast(data_type)).alias(name)

    return (
        parsed_messages.filter(F.col("refusal").isNull())
        .select(
            "message_id",
            "enqueued_at",
            F.coalesce("body.ingestion_event.run_id", F.lit(LOCAL_RUN_ID)).alias(
                "run_id"
            ),
            F.posexplode("body.ratings"),
        )
        .select(
            "message_id",
            (F.col("pos") + 1).alias("item_no"),
            "run_id",
            *(extract_field(name) for name in RATINGS_HEADER.values()),
            "enqueued_at",
        )
    )


def _declared_fields() -> Column:
    """Parse the body with only the four known rating fields, as VARIANT rejects duplicate keys."""
    body = F.from_json(
        "payload", PAYLOAD_SCHEMA.replace("VARIANT", "STRING"), _STRICT_JSON
    )
    schema = ", ".join(f"{name} VARIANT" for name in RATINGS_HEADER.values())
    items = F.transform(
        body["ratings"], lambda raw: F.to_variant_object(F.from_json(raw, schema))
    )
    return body.withField("ratings", items)
