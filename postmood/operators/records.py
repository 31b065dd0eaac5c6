"""Turning topic records into posts.

Three readings of a record: the post-text topic keyed by ``<post id>:<tag>``,
the same topic with the raw text length as id, and JSON-encoded posts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.functions import text as tx
from postmood.functions.rows import rows_where

# A key as the fan-out writes it: no spaces, signs or zeros that a number doesn't need.
_RECORD_KEY = r"^(?:0|-?[1-9][0-9]*):(?:0|[1-9][0-9]*)\z"
_JSON_WS = " \t\n\r"
# What the plain JSON reader takes by default and JSON doesn't allow.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A JSON string literal (escapes included), skipped when counting brackets.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def key_post_id(key: Column) -> Column:
    """The post id before the key's first ':' (or the whole key), null when unreadable."""
    head = F.substring_index(key, ":", 1)
    return F.when(head.rlike(r"^-?[0-9]+\z"), head.try_cast("bigint"))


def raw_message_records(messages: DataFrame) -> DataFrame:
    """Records keyed by their source post id, with cleaned text.

    Records with a null key, an unreadable id or a null value are dropped;
    an empty value is kept.
    """
    rid = key_post_id(F.col("msg_key"))
    return (
        messages.filter(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())
        .select("msg_partition", "msg_offset", rid.alias("id"), tx.normalize_text("msg_value").alias("clean_text"))
        .filter(F.col("id").isNotNull())
    )


def length_id_records(messages: DataFrame) -> DataFrame:
    """Records whose id is the raw value's length in UTF-16 code units (not unique)."""
    return messages.filter(F.col("msg_value").isNotNull()).select(
        "msg_partition",
        "msg_offset",
        tx.utf16_length("msg_value").alias("id"),
        tx.normalize_text("msg_value").alias("clean_text"),
    )


def missing_records(messages: DataFrame) -> DataFrame:
    """The keyed hashtag records that a topic lacks, of posts that it has some of.

    Only records with a key in exactly the form ``<post id>:<tag position>``
    count. A post is known by its id and text, and should have a record for
    each of its hashtags; returns ``msg_key`` and ``msg_value`` of the others.
    """
    key = F.split("msg_key", ":")
    placed = messages.where(F.col("msg_value").isNotNull() & F.col("msg_key").rlike(_RECORD_KEY)).select(
        F.get(key, 0).try_cast("bigint").alias("id"), F.get(key, 1).try_cast("int").alias("tag_pos"), "msg_value")
    posts = placed.where("id IS NOT NULL AND tag_pos IS NOT NULL").groupBy("id", "msg_value").agg(F.collect_set("tag_pos").alias("found"))
    tags = F.size(tx.hashtags("msg_value"))
    wanted = F.when(tags > 0, F.sequence(F.lit(0), tags - 1))
    return posts.select("id", "msg_value", F.explode(F.array_except(wanted, "found")).alias("tag_pos")).select(
        F.concat_ws(":", "id", "tag_pos").alias("msg_key"), "msg_value")


def _bracket_count(json_text: Column) -> Column:
    """Brackets and braces outside JSON string literals."""
    tokens = F.regexp_extract_all(json_text, F.lit(_JSON_STRING + r"|([\[\]{}])"), 1)
    return F.size(F.array_remove(tokens, ""))


# The declared shape of a JSON post: the fields read, with their types.
JSON_POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
])
_FIELD_NAMES = [f.name for f in JSON_POST_SCHEMA.fields]
# The JSON value type each declared type must have: an integer literal that
# fits 64 bits, or a string. Anything else (a quoted id, a fraction, a number
# beyond 64 bits, text as a number, object or array) fails the check.
_JSON_TYPE = {"bigint": "BIGINT", "string": "STRING"}


def _one_object(payload: Column) -> Column:
    """Whether brackets close before the end of ``payload`` only at its last one: nothing follows the first object."""
    brackets = F.array_remove(F.regexp_extract_all(payload, F.lit(_JSON_STRING + r"|([\[\]{}])"), 1), "")
    state = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed"))

    def step(at: Column, bracket: Column) -> Column:
        depth = at.depth + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return F.struct(depth.alias("depth"), (at.closed + (depth == 0).cast("int")).alias("closed"))

    return F.aggregate(brackets, state, step, lambda at: (at.depth == 0) & (at.closed == 1))


def _parsed(post_json: DataFrame) -> DataFrame:
    """``msg_offset``, ``payload``, the payload as a variant ``_doc``, and ``_own``.

    The variant parser refuses an object in which any key repeats. Where only
    ignored fields do, ``_own`` holds the fields that are read, as variants.
    """
    whole = post_json.select("msg_offset", "payload", F.try_parse_json("payload").alias("_doc"))
    own = F.from_json("payload", ", ".join(f"{name} variant" for name in _FIELD_NAMES), _STRICT_JSON)
    names = F.filter(F.json_object_keys("payload"), lambda name: name.isin(_FIELD_NAMES))
    readable = F.col("_doc").isNull() & (F.size(names) == len(_FIELD_NAMES)) & (F.size(F.array_distinct(names)) == len(_FIELD_NAMES))
    return whole.select("msg_offset", "payload", "_doc", F.when(readable & _one_object(F.col("payload")), own).alias("_own"))


def _json_post_fields(doc: Column, own: Column, payload: Column) -> list[Column]:
    """``_keep``, ``id`` and ``_text`` of a payload parsed once (see :func:`_parsed`).

    Each field of :data:`JSON_POST_SCHEMA` must be present with exactly its
    declared JSON type; its value is then read with that type.
    """

    def field(name: str, type_name: str = "variant") -> Column:
        return F.coalesce(F.try_variant_get(doc, f"$.{name}", type_name), F.try_variant_get(own[name], "$", type_name))

    trimmed = F.btrim(payload, F.lit(_JSON_WS))
    # The parser stops after the first JSON value; a payload is one object only
    # when it is wrapped in braces and holds no brackets beyond the parsed ones.
    single_object = (
        trimmed.startswith("{")
        & trimmed.endswith("}")
        & (own.isNotNull() | (_bracket_count(payload) == _bracket_count(F.to_json(doc))))
    )
    typed = reduce(
        and_,
        [F.schema_of_variant(field(f.name)) == _JSON_TYPE[f.dataType.simpleString()] for f in JSON_POST_SCHEMA.fields],
    )
    values = {f.name: field(f.name, f.dataType.simpleString()) for f in JSON_POST_SCHEMA.fields}
    keep = single_object & typed & (values["lang"] == "en")
    return [
        F.coalesce(keep, F.lit(False)).alias("_keep"),
        values["id"].alias("id"),
        values["text"].alias("_text"),
    ]


def json_post_records(post_json: DataFrame) -> DataFrame:
    """Well-formed English posts: one JSON object with integer ``id``, string ``text`` and ``lang`` 'en'.

    Escapes (surrogate pairs included) are decoded, then the text is cleaned.
    Malformed payloads, non-objects, missing or null fields, ids written as
    strings or fractions and text of another type are dropped.
    """
    checked = _parsed(post_json).select("msg_offset", *_json_post_fields(F.col("_doc"), F.col("_own"), F.col("payload")))
    kept = rows_where(checked, "_keep", ["msg_offset", "id", "_text"])
    return kept.select("msg_offset", "id", tx.normalize_text("_text").alias("clean_text"))


def json_post_rejects(post_json: DataFrame) -> DataFrame:
    """The payloads :func:`json_post_records` drops, with their offsets, unchanged."""
    checked = _parsed(post_json).select("msg_offset", "payload", *_json_post_fields(F.col("_doc"), F.col("_own"), F.col("payload")))
    return rows_where(checked.withColumn("_drop", ~F.col("_keep")), "_drop", ["msg_offset", "payload"])
