from __future__ import annotations

from postlake.operators.decoding import decode_payloads
from postlake.operators.quality import profile_payload_fields
from postlake.schemas import RAW, STREAM_RECORDS
from tests.samples import make_stream_record, collect_sorted_tuples, values

# Intentionally malformed test inputs.
MALFORMED_PAYLOADS = [
    "",
    "null",
    "[{}]",
    '"{}"',
    '{"id": "a"',
    '{"id": "a"} x',
    "{},{}",
    "{}]",
    "{'id': 'a'}",
    '{"a": NaN}',
]


def records(table, *payloads):
    return table(
        STREAM_RECORDS,
        *[make_stream_record(i, payload) for i, payload in enumerate(payloads)],
    )


def test_only_single_valid_json_object_is_readable(table):
    decoded_df = decode_payloads(records(table, " {} ", *MALFORMED_PAYLOADS), ["id"])
    assert values(decoded_df, "readable") == [True] + [False] * len(MALFORMED_PAYLOADS)
    assert set(values(decoded_df, "id")) == {None}


def test_invalid_counter_becomes_null_without_affecting_other_fields(table):
    raw_likes = [17, "17", "-3", "1.2K", 1.5, True, [1], " 4", 2**63]
    decoded_df = decode_payloads(
        records(table, *[{"likes": likes, "id": "a"} for likes in raw_likes]),
        ["likes", "id"],
    )
    assert values(decoded_df, "likes") == [17, 17, -3, *[None] * 6]
    assert set(values(decoded_df, "id")) == {"a"}


def test_decodes_nested_fields_and_escapes_to_declared_types(table):
    post = {
        "usuario": 'ñ"🙂',
        "coordenadas": {"lat": 4, "lon": "east"},
        "comentarios_top": [{"karma": "7", "extra": 1}, None],
        "hashtags": "#not-a-list",
        "unknown": {"id": "inner"},
    }
    decoded_df = decode_payloads(records(table, post)).select(RAW.names)
    assert decoded_df.schema.simpleString() == RAW.simpleString()
    assert collect_sorted_tuples(
        decoded_df, "id", "usuario", "coordenadas", "comentarios_top.karma", "hashtags"
    ) == [(None, 'ñ"🙂', {"lat": 4.0, "lon": None}, [7, None], None)]


def test_field_profile_uses_last_value_of_duplicate_key(table):
    profile_df = profile_payload_fields(
        records(
            table,
            '{"likes": 1, "a\\"b": "[", "likes": "1", "Id": null}',
            '{"likes": 2}',
            "{",
        )
    )
    assert collect_sorted_tuples(profile_df, "field", "kind", "share", "declared") == [
        ("Id", "null", 0.5, False),
        ('a"b', "string", 0.5, False),
        ("likes", "number", 0.5, True),
        ("likes", "string", 0.5, True),
    ]
