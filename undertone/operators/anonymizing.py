"""Anonymize the crawler's JSON documents for sharing: pseudonymize ids and remove names and avatars."""

import hashlib
import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.functions.identifiers import PSEUDONYM_DIGITS
from undertone.functions.json_values import (
    STRICT_OPTIONS,
    is_json_object,
    extract_variant_string,
)
from undertone.session import register_pickle_by_value

register_pickle_by_value(__name__)

IDENTIFYING_FIELDS = frozenset({"uname", "name", "face"})
# Pseudonym prefix for each id field.
_OWNER_ID_PREFIXES = {"mid": "UP_"}
_COMMENT_ID_PREFIXES = {"rpid": "R_", "uid": "U_"}


@dataclass(frozen=True)
class _RawNumber:
    """A JSON number kept as its source text to avoid floating-point rounding."""

    text: str


def anonymize_body(body: str, salt: str = "") -> str:
    """Remove identifying fields at any depth from a valid JSON object and pseudonymize its ids.

    String ids are treated as existing pseudonyms and left unchanged, so the function is idempotent.
    Other non-integer ids become null. All other fields and their order are preserved.
    """

    def drop_identifying_fields(fields: list[tuple[str, object]]) -> dict:
        return {name: value for name, value in fields if name not in IDENTIFYING_FIELDS}

    def pseudonymize_ids(record: object, prefixes: dict[str, str]) -> None:
        for name in prefixes.keys() & record.keys() if isinstance(record, dict) else ():
            if type(record[name]) is int:
                digest = hashlib.sha256(f"{salt}{record[name]}".encode()).hexdigest()
                record[name] = prefixes[name] + digest[:PSEUDONYM_DIGITS]
            elif not isinstance(record[name], str):
                record[name] = None

    document = json.loads(
        body, object_pairs_hook=drop_identifying_fields, parse_float=_RawNumber
    )
    pseudonymize_ids(document.get("owner"), _OWNER_ID_PREFIXES)
    if isinstance(document.get("comments"), list):
        for comment in document["comments"]:
            pseudonymize_ids(comment, _COMMENT_ID_PREFIXES)

    # Serialize floats as strings, then unquote them using a sentinel the body can't contain: its own hash.
    sentinel = hashlib.sha256(body.encode()).hexdigest()
    text = json.dumps(
        document,
        ensure_ascii=False,
        default=lambda number: f"{sentinel}{number.text}{sentinel}",
    )
    return (
        text.replace(f'"{sentinel}', "")
        .replace(f'{sentinel}"', "")
        .encode(errors="backslashreplace")
        .decode()
    )


def anonymize_files(files: DataFrame, salt: str = "") -> DataFrame:
    """Keep the files that are valid JSON objects and apply ``anonymize_body`` to each, without a shuffle."""

    @F.arrow_udf("string")
    def anonymize_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [body and anonymize_body(body, salt) for body in bodies.to_pylist()],
            pa.string(),
        )

    return files.filter(is_json_object("body")).withColumn(
        "body", anonymize_udf("body")
    )


def describe_anonymized_files(files: DataFrame) -> DataFrame:
    """Report the user data left in exported files: ``slot`` 0 is a document's owner, 1 and up are its comments.

    ``field_names`` lists the remaining fields of each owner or comment, for review before sharing.
    """
    schema = "bvid variant, title variant, owner variant, comments array<variant>"
    parsed = files.select(
        "file_id", F.inline(F.array(F.from_json("body", schema, STRICT_OPTIONS)))
    )
    exploded = parsed.select(
        "file_id",
        extract_variant_string("bvid").alias("bvid"),
        extract_variant_string("title").alias("title"),
        F.posexplode(F.expr("array(owner) || nvl(comments, array())")).alias(
            "slot", "holder"
        ),
    ).withColumn(
        "fields", F.expr("try_variant_get(holder, '$', 'map<string, variant>')")
    )
    is_owner = F.col("slot") == 0
    return exploded.filter(is_owner | F.col("fields").isNotNull()).select(
        "file_id",
        "slot",
        "bvid",
        F.when(is_owner, extract_variant_string("fields.mid")).alias("owner_anon"),
        F.when(~is_owner, extract_variant_string("fields.rpid")).alias("rpid_anon"),
        F.when(~is_owner, extract_variant_string("fields.uid")).alias("author_anon"),
        F.when(is_owner, F.col("title"))
        .otherwise(extract_variant_string("fields.message"))
        .alias("content"),
        F.expr("array_join(sort_array(map_keys(fields)), ',') AS field_names"),
    )
