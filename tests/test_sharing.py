"""Test the anonymized JSON export. All users are synthetic, and some files are intentionally malformed."""

import hashlib
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_df
from undertone.functions.identifiers import pseudonymize
from undertone.operators.anonymizing import anonymize_body


def expected_pseudonym(value, prefix):
    return (
        prefix + hashlib.sha256(b"%d" % value).hexdigest()[:8]
        if type(value) is int
        else text(value)
    )


def text(value):
    return value if isinstance(value, str) else None


def field_names(record):
    return (
        ",".join(sorted(set(record) - {"uname", "name", "face"}))
        if isinstance(record, dict)
        else None
    )


def expected_rows(file_id, body):
    try:
        document = json.loads(body or "", parse_constant=int)
    except ValueError:
        return
    if isinstance(document, dict):
        bvid = text(document.get("bvid"))
        owner = document.get("owner")
        comments = document.get("comments")
        mid = owner.get("mid") if isinstance(owner, dict) else None
        yield file_id, 0, bvid, expected_pseudonym(mid, "UP_"), None, None, text(
            document.get("title")
        ), field_names(owner)
        for position, comment in enumerate(
            comments if isinstance(comments, list) else [], start=1
        ):
            if isinstance(comment, dict):
                ids = expected_pseudonym(comment.get("rpid"), "R_"), expected_pseudonym(
                    comment.get("uid"), "U_"
                )
                yield file_id, position, bvid, None, *ids, text(
                    comment.get("message")
                ), field_names(comment)


def read_json_files(directory: Path) -> dict[str, str]:
    return {
        str(path.relative_to(directory)): path.read_text()
        for path in directory.glob("*/*.json")
    }


def test_anonymization_preserves_other_fields_verbatim():
    preserved_fields = r'"n": [0.10, 1e400, 123456789012345678901234567890, null], "half": "\ud800 好", "uid": 5'
    exported = anonymize_body(
        '{"a": [{"b": {"face": 1}, "name": {}}], ' + preserved_fields + "}"
    )
    assert exported == '{"a": [{"b": {}}], ' + preserved_fields + "}"


def test_pseudonyms_match_between_files_and_tables(spark):
    (table_pseudonym,) = (
        make_df(spark, "uid long", [(-12,)])
        .select(pseudonymize("uid", "U_", "盐"))
        .first()
    )
    assert json.loads(anonymize_body('{"comments": [{"uid": -12}]}', "盐")) == {
        "comments": [{"uid": table_pseudonym}]
    }
