"""The comment topic: decoding, quarantine and encoding of JSON messages.

A raw message row has ``topic_partition``, ``msg_offset``, ``msg_key``,
``published_at`` and the JSON ``payload``. A payload is one JSON object with
the 15 archive field names, typed: numbers as JSON integers (times in epoch
milliseconds), the pick flag as a JSON boolean and text as JSON strings.

Decoding parses each payload once into a ``VARIANT`` and checks every field's
JSON type from it, all with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.functions.parse import epoch_millis_to_ts
from threadscope.sources.archive import RAW_FIELDS

# Fields holding 32-bit integers; the other two numbers, approveDate and
# createDate, hold 64-bit epoch milliseconds.
INT_FIELDS = ["articleWordCount", "commentID", "depth", "inReplyTo", "recommendations",
              "userID"]
BOOL_FIELDS = ["editorsSelection"]
TEXT_FIELDS = ["articleId", "commentType", "parentUserDispalyName", "sectionName",
               "userDisplayName", "userLocation"]

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _json_type(name: str) -> str:
    """The JSON type that a field must have, as `schema_of_variant` names it."""
    return "STRING" if name in TEXT_FIELDS else "BOOLEAN" if name in BOOL_FIELDS else "BIGINT"


# The schema of an object in which every field is known and has its type or is null. Fields come sorted by name.
USUAL_SCHEMA = "^OBJECT<" + "".join(f"(?:{name}: (?:{_json_type(name)}|VOID)(?:, |>$))?" for name in sorted(RAW_FIELDS)) + "$"

# All fields of a message. A message whose fields have their JSON types is read as this without any change of a value.
FIELDS = "STRUCT<" + ", ".join(f"{name}: {_json_type(name)}" for name in RAW_FIELDS) + ">"


def _fields(v: Column) -> Column:
    return F.try_variant_get(v, "$", FIELDS)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _field_type(v: Column, name: str) -> Column:
    """JSON type of a field: NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(_field(v, name))


def _field_ok(v: Column, name: str) -> Column:
    t = _field_type(v, name)
    absent_or_null = t.isNull() | (t == F.lit("VOID"))
    ok = t == F.lit(_json_type(name))
    if name in INT_FIELDS:
        ok = ok & F.try_variant_get(v, f"$.{name}", "bigint").between(INT_MIN, INT_MAX)
    return absent_or_null | F.coalesce(ok, F.lit(False))


def _usual(v: Column, fields: Column) -> Column:
    """Whether all fields are known and right, told by one look at the whole schema."""
    usual = F.schema_of_variant(v).rlike(USUAL_SCHEMA)
    for name in INT_FIELDS:
        usual = usual & F.coalesce(fields[name].between(INT_MIN, INT_MAX), F.lit(True))
    return usual


def reject_reason(payload: Column | str = "payload", parsed: Column | None = None, fields: Column | None = None) -> Column:
    """'invalid', 'unknown_field' or NULL (accepted) for a message payload.

    ``parsed`` is the payload already parsed as a variant; pass a column that
    holds it so that the text is parsed once per message, not once per check.
    ``fields`` is likewise a column with the fields read from that variant.
    Fields are checked one by one only in messages that are not of the usual form.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    v = F.try_parse_json(payload) if parsed is None else parsed
    keys = F.json_object_keys(payload)
    # The parser stops after the first value, so trailing text is caught by
    # requiring the payload to be exactly one element when wrapped in brackets,
    # and exactly one field's value in braces: no text can close both early.
    single = ((F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1)
              & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), payload, F.lit("}")))) == 1))
    is_object = v.isNotNull() & keys.isNotNull() & single
    fields_ok = F.lit(True)
    for name in RAW_FIELDS:
        fields_ok = fields_ok & _field_ok(v, name)
    known = F.array(*[F.lit(n) for n in RAW_FIELDS])
    unknown = F.exists(keys, lambda k: ~F.array_contains(known, k))
    return (F.when(F.coalesce(_usual(v, _fields(v) if fields is None else fields) & is_object, F.lit(False)), F.lit(None).cast("string"))
            .when(~F.coalesce(is_object, F.lit(False)), F.lit("invalid"))
            .when(~fields_ok, F.lit("invalid"))
            .when(unknown, F.lit("unknown_field")))


def decoded_projection(fields: Column) -> list[Column]:
    """Typed comment columns of an accepted message's ``fields``."""
    def num(name: str, sql_type: str) -> Column:
        return F.coalesce(fields[name].cast(sql_type), F.lit(0).cast(sql_type))

    def text(name: str) -> Column:
        return fields[name]

    return [
        epoch_millis_to_ts(num("approveDate", "bigint")).alias("approved_at"),
        text("articleId").alias("article_id"),
        num("articleWordCount", "int").alias("article_word_count"),
        num("commentID", "bigint").alias("comment_id"),
        text("commentType").alias("comment_type"),
        epoch_millis_to_ts(num("createDate", "bigint")).alias("created_at"),
        num("depth", "int").alias("depth"),
        F.coalesce(fields["editorsSelection"], F.lit(False)).alias("editors_selection"),
        num("inReplyTo", "bigint").alias("in_reply_to"),
        text("parentUserDispalyName").alias("parent_user_name"),
        F.nullif(num("recommendations", "bigint"), F.lit(-1)).alias("recommendations"),
        text("sectionName").alias("section_name"),
        text("userDisplayName").alias("user_name"),
        F.nullif(num("userID", "bigint"), F.lit(-1)).alias("user_id"),
        text("userLocation").alias("user_location"),
    ]


def classify(raw: DataFrame) -> DataFrame:
    """Raw messages with the parsed payload ``_v``, its ``_fields`` and the reject ``reason``.

    The fields are read from the payload together, which takes far less time than one by one.
    """
    parsed = raw.withColumn("_v", F.try_parse_json("payload")).withColumn("_fields", _fields(F.col("_v")))
    return parsed.withColumn("reason", reject_reason("payload", F.col("_v"), F.col("_fields")))


def text_field(name: str) -> Column:
    """A text field of a message classified by :func:`classify`; NULL if it is missing."""
    return F.col("_fields")[name]


def _keep_if(classified: DataFrame, condition: Column, row: Column) -> DataFrame:
    """Rows of ``row`` (a struct) for messages meeting ``condition``.

    Written as an inline of a one-element array or NULL rather than a filter:
    a filter would be pushed below the projection that parses the payload,
    and the optimizer would then copy the parse into every check.
    """
    return classified.select(F.inline(F.when(condition, F.array(row))))


def accepted(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Decoded comments: one row per accepted message, keyed by partition and offset.

    ``extra`` names raw columns to keep (such as ``published_at``).
    """
    row = F.struct(F.col("topic_partition").cast("int").alias("topic_partition"),
                   F.col("msg_offset").cast("bigint").alias("msg_offset"),
                   *[F.col(c) for c in (extra or [])], *decoded_projection(F.col("_fields")))
    return _keep_if(classify(raw), F.col("reason").isNull(), row)


def rejects(raw: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the reason and the payload as sent."""
    row = F.struct(F.col("topic_partition").cast("int").alias("topic_partition"),
                   F.col("msg_offset").cast("bigint").alias("msg_offset"),
                   F.col("reason"), F.col("payload"))
    return _keep_if(classify(raw), F.col("reason").isNotNull(), row)


def messages(raw: DataFrame) -> DataFrame:
    """Every raw message once: its position, the typed columns and its outcome.

    ``outcome`` is 'accepted' or 'rejected'; rejected messages carry the ``reason`` and the
    payload as sent, and no typed values.
    """
    ok = F.col("reason").isNull()
    return classify(raw).select(
        F.col("topic_partition").cast("int").alias("topic_partition"), F.col("msg_offset").cast("bigint").alias("msg_offset"),
        F.when(ok, F.struct(*decoded_projection(F.col("_fields")))).alias("comment"), "reason", F.when(~ok, F.col("payload")).alias("payload"),
        F.when(ok, "accepted").otherwise("rejected").alias("outcome")).select("topic_partition", "msg_offset", "comment.*", "reason", "payload", "outcome")


def encode(comments: DataFrame) -> Column:
    """One JSON message per typed comment, with the wire field names.

    Times are epoch milliseconds, NULL likes or user ids are written as -1 and
    every field is present (JSON null for a NULL text).
    """
    def ms(c: str) -> Column:
        return F.unix_millis(F.col(c))

    payload = F.struct(
        ms("approved_at").alias("approveDate"),
        F.col("article_id").alias("articleId"),
        F.col("article_word_count").alias("articleWordCount"),
        F.col("comment_id").alias("commentID"),
        F.col("comment_type").alias("commentType"),
        ms("created_at").alias("createDate"),
        F.col("depth").alias("depth"),
        F.col("editors_selection").alias("editorsSelection"),
        F.col("in_reply_to").alias("inReplyTo"),
        F.col("parent_user_name").alias("parentUserDispalyName"),
        F.coalesce(F.col("recommendations"), F.lit(-1)).alias("recommendations"),
        F.col("section_name").alias("sectionName"),
        F.col("user_name").alias("userDisplayName"),
        F.coalesce(F.col("user_id"), F.lit(-1)).alias("userID"),
        F.col("user_location").alias("userLocation"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})
