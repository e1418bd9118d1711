"""Message decoding, payload parsing and payload encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ticketlens.model import ENRICHED_COLUMNS, MESSAGE_ID, TICKET_FIELDS, TICKET_SCHEMA

ENRICHED_DDL = ", ".join(f"{c} {'int' if c == 'priority_level' else 'string'}" for c in ENRICHED_COLUMNS)

# Member that closes the array a payload is parsed in.
SEAL = "end of payload"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and payload bytes as UTF-8 text, beside the message id; broker metadata dropped.

    Null stays null and empty bytes give ''. Nothing is trimmed or parsed.
    """
    return messages.select(
        *MESSAGE_ID, F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def payload_text(value: Column | str = "value") -> Column:
    """The payload as text when it is valid UTF-8, otherwise null."""
    c = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(c.cast("string"))


def with_ticket_fields(rows: DataFrame, text: Column) -> DataFrame:
    """Add the six ticket fields, read from JSON text with a fixed schema.

    Names match exactly and the last of a repeated name wins; numbers, booleans and
    nested values become their JSON text; single quotes are accepted. Text that is not
    one JSON object and nothing else gives six nulls.

    The text is read as the first of two members of an array. The second holds a hash of the
    text: it is found in its place only if the text ended where its object did. The fields
    come out of a generator, so no later filter or projection parses the text again.
    """
    sealed = StructType([*TICKET_SCHEMA.fields, StructField(SEAL, StringType())])
    hashed = F.xxhash64("_text").cast("string")
    members = F.concat(F.lit("["), F.col("_text"), F.lit(f', {{"{SEAL}": "'), hashed, F.lit('"}]'))
    read = rows.select("*", text.alias("_text")).select(*rows.columns, hashed.alias("_hash"), F.from_json(members, ArrayType(sealed)).alias("_members"))
    whole = (F.size("_members") == 2) & (F.get("_members", F.lit(1))[SEAL] == F.col("_hash"))
    return read.select(*rows.columns, F.inline_outer(F.when(whole, F.slice("_members", 1, 1)))).drop(SEAL)


def parse_payloads(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: its id, key as text and the six ticket fields.

    Unparseable payloads are kept as all-null tickets.
    """
    rows = messages.select(*MESSAGE_ID, *keep, F.col("key").cast("string").alias("_key"), F.col("value").alias("_value"))
    return with_ticket_fields(rows, payload_text("_value")).select(*MESSAGE_ID, *keep, F.col("_key").alias("key"), *TICKET_FIELDS)


def encode_enriched(columns: tuple[str, ...] = ENRICHED_COLUMNS) -> Column:
    """The routed payload: the enriched row as one JSON object, members in column order,
    null members left out, priority_level a number."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def team_inboxes(routed: DataFrame) -> DataFrame:
    """Every ticket in the messages of the team topics once per topic, however often it was sent.

    Members left out of a payload are null. Messages are repeats when their topic and all
    nine members are equal, so each version of a ticket keeps its row.
    """
    read = routed.select("topic", F.from_json(F.col("value").cast("string"), ENRICHED_DDL).alias("_t"))
    return read.select("topic", "_t.*").distinct()


def encode_ticket() -> Column:
    """The ingest payload: the six ticket fields as one JSON object, null fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in TICKET_FIELDS]), {"ignoreNullFields": "false"})
