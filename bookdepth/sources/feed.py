"""Raw exchange messages captured as text: depth diffs and REST depth snapshots.

Payloads are parsed with explicit schemas (never inferred). A diff must be one
JSON object with integer ``E``, ``U`` and ``u``, a string ``s`` and arrays of
two-string arrays ``b`` and ``a``; a snapshot an object with an integer
``lastUpdateId`` and arrays ``bids`` and ``asks``. Anything else (null,
empty, cut-off, quoted numbers, error objects) is not returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIRS = T.ArrayType(T.ArrayType(T.StringType()))

# ``U`` and ``u`` differ only in case; the positional cast below renames them
# so later field access is unambiguous.
DIFF_JSON = T.StructType([
    T.StructField("E", T.LongType()), T.StructField("U", T.LongType()), T.StructField("u", T.LongType()),
    T.StructField("s", T.StringType()), T.StructField("b", PAIRS), T.StructField("a", PAIRS),
])
DIFF_FIELDS = ("struct<event_time:bigint,first_update_id:bigint,final_update_id:bigint,"
               "symbol:string,b:array<array<string>>,a:array<array<string>>>")

SNAPSHOT_JSON = T.StructType([
    T.StructField("lastUpdateId", T.LongType()),
    T.StructField("bids", PAIRS), T.StructField("asks", PAIRS),
])

_OPTIONS = {"mode": "PERMISSIVE", "allowNumericLeadingZeros": "false", "allowNonNumericNumbers": "false"}


def _trimmed(payload: Column) -> Column:
    return F.regexp_replace(payload, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def _pairs_ok(pairs: Column) -> Column:
    return pairs.isNotNull() & F.forall(pairs, lambda p: (F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull())


def _levels(pairs: Column) -> Column:
    return F.transform(pairs, lambda p: F.struct(p[0].alias("price"), p[1].alias("quantity")))


def _one_object(body: Column, texts: tuple[str, ...], sides: tuple[str, ...]) -> Column:
    """Whether the payload is one JSON object whose ``texts`` are strings and ``sides`` hold only strings.

    ``from_json`` turns any value into text and ignores what follows the first object. Here the body is
    parsed as the only element of an array, and the types of its values are looked at.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    kind = lambda path: F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    ok = body.startswith("{") & body.endswith("}") & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    for name in texts:
        ok = ok & (kind(f"$[0].{name}") == "STRING")
    for name in sides:
        ok = ok & kind(f"$[0].{name}").isin("ARRAY<ARRAY<STRING>>", "ARRAY<VOID>")
    return F.coalesce(ok, F.lit(False))


def read_diffs(messages: DataFrame) -> DataFrame:
    """Well-formed depth diff messages in the ``depth_diffs`` schema."""
    body = _trimmed(F.col("payload"))
    parsed = (messages.where(F.col("stream").startswith("depth:"))
              .select("msg_id", "session_id", body.alias("_body"))
              .withColumn("j", F.from_json("_body", DIFF_JSON, _OPTIONS).cast(DIFF_FIELDS)))
    ok = (_one_object(F.col("_body"), ("s",), ("b", "a")) & F.col("j").isNotNull()
          & F.col("j.event_time").isNotNull() & F.col("j.first_update_id").isNotNull()
          & F.col("j.final_update_id").isNotNull() & F.col("j.symbol").isNotNull()
          & _pairs_ok(F.col("j.b")) & _pairs_ok(F.col("j.a")))
    return (parsed.where(ok)
            .select(F.col("msg_id").alias("arrival_seq"), F.col("j.symbol").alias("symbol"), "session_id",
                    F.col("j.event_time").alias("event_time"),
                    F.col("j.first_update_id").alias("first_update_id"),
                    F.col("j.final_update_id").alias("final_update_id"),
                    _levels(F.col("j.b")).alias("bids"), _levels(F.col("j.a")).alias("asks")))


def read_snapshots(messages: DataFrame, *carry: str) -> DataFrame:
    """Well-formed depth snapshot responses in the ``depth_snapshots`` schema."""
    body = _trimmed(F.col("payload"))
    parsed = (messages.where(F.col("stream").startswith("snapshot:"))
              .select(*carry, "session_id", F.substring(F.col("stream"), len("snapshot:") + 1, 1 << 30).alias("symbol"),
                      F.col("received_at").alias("fetched_at"), body.alias("_body"))
              .withColumn("j", F.from_json("_body", SNAPSHOT_JSON, _OPTIONS)))
    ok = (_one_object(F.col("_body"), (), ("bids", "asks")) & F.col("j").isNotNull() & F.col("j.lastUpdateId").isNotNull()
          & _pairs_ok(F.col("j.bids")) & _pairs_ok(F.col("j.asks")))
    return (parsed.where(ok)
            .select(*carry, "session_id", "symbol", "fetched_at", F.col("j.lastUpdateId").alias("last_update_id"),
                    _levels(F.col("j.bids")).alias("bids"), _levels(F.col("j.asks")).alias("asks")))
