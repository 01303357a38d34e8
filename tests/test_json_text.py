"""Tests for strict JSON parsing against Python's parser. All malformed input is synthetic."""

import json
from decimal import Decimal
from random import Random

from tests.support import evaluate
from trendweir.functions import json_text
from trendweir.schemas import LONG, TEXT, string_struct, struct

OBJECTS = [
    '{"a": "x", "b": "y"}',
    ' {"b":1.50,"a":2e3}\n',
    '{"a": -0, "b": 12345678.9, "c": [1.0, {"a": 1e400}]}',
    '{"a": "say \\"b\\": 1.50", "b": 1E+400}',
    '{"a": "\\u00e9\\n\\\\", "A": "other", "b": null}',
    '{"a": 123456789012345678901234567890, "b": true}',
    "{}",
]
ARRAYS = [
    '[{"a": 1.50, "b": {"c": 2e3}},\n 3, "{\\"a\\": 1}", null, [{}], {"d": [0.10, 1e400, -0]}]',
    '["\\u007b}", {"a": "\\"{"}, {}]',
    "[]",
]
NOT_JSON = [
    None,
    "",
    " ",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 007}',
    '{"a": 1,}',
    "[1,]",
    "{1.5: 2}",
]


def generate_mutations(texts, count):
    """Return the inputs, invalid JSON, variants with trailing data and `count` random mutations."""
    rng = Random(1)
    suffixes = ("}", "]", " x", ',"z":1', "{}", ",{}", "}}", "\x00")
    cases = [
        *texts,
        *NOT_JSON,
        *(text + suffix for text in texts for suffix in suffixes),
    ]
    for _ in range(count):
        text = rng.choice(texts)
        start = rng.randrange(len(text))
        end = rng.choice([start, start + 1, len(text)])
        cases.append(text[:start] + rng.choice(["", *'"{}[],:\\ \t.e-0']) + text[end:])
    return cases


def strict_loads(text, parse_number=str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=parse_number,
            parse_float=parse_number,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def parse_a_and_b(text):
    return json_text.parse_message(text, string_struct("a", "b"))


def test_parse_message_accepts_only_single_json_objects(spark):
    texts = generate_mutations(OBJECTS + ARRAYS, 4000)
    parsed = evaluate(spark, parse_a_and_b, "string", texts)
    for text, fields in zip(texts, parsed, strict=True):
        expected = strict_loads(text)
        assert (fields is not None) == isinstance(expected, dict), text
        for name, value in (fields or {}).items():
            if isinstance(expected.get(name), str | None):
                assert value == expected.get(name), text


def test_array_objects_splits_arrays_and_preserves_object_values(spark):
    texts = generate_mutations(ARRAYS + OBJECTS[:1], 4000)
    for text, actual in zip(
        texts, evaluate(spark, json_text.array_objects, "string", texts)
    ):
        expected = strict_loads(text, Decimal)
        if not isinstance(expected, list):
            assert actual is None, text
            continue
        objects = [
            element if isinstance(element, dict) else None for element in expected
        ]
        assert [strict_loads(element, Decimal) for element in actual] == objects, text
        assert not any("\n" in element for element in actual if element)


def test_long_messages_are_not_truncated(spark):
    title = 'a "quoted": 1.5 \\ word ' * 50_000
    text = json.dumps({"a": title})[:-1] + ', "b": 1.50}'
    parsed = evaluate(spark, parse_a_and_b, "string", [text])
    assert parsed == [{"a": title, "b": "1.50"}]


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_values = ['"12"', '""', "1.0", "true", '{"n": 1}', "[1]", str(2**63)]
    texts = [f'{{"n": {value}, "t": 2.50}}' for value in ["-7", *invalid_values]]
    schema = struct(n=LONG, t=TEXT)
    parsed = evaluate(
        spark, lambda text: json_text.parse_record(text, schema), "string", texts
    )
    assert parsed == [
        {"n": n, "t": "2.50"} for n in [-7] + [None] * len(invalid_values)
    ]


def test_payload_text_decodes_only_valid_utf8(spark):
    payloads = [
        "é😀".encode(),
        b"",
        b"\xff",
        b"\xc3",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        None,
    ]
    expected = ["é😀", "", None, None, None, None, None]
    assert evaluate(spark, json_text.payload_text, "binary", payloads) == expected


def test_field_types_distinguishes_numeric_strings_from_numbers(spark):
    text = '{"s": "12", "n": 12, "x": 1e400, "b": false, "z": null, "l": [], "o": {"s": 1}, "S": 1}'
    fields, *rejected = evaluate(
        spark, json_text.field_types, "string", [text, "[{}]", text + "}"]
    )
    assert {field["field_name"]: field["json_type"] for field in fields} == {
        "s": "string",
        "n": "number",
        "x": "number",
        "b": "boolean",
        "z": "null",
        "l": "array",
        "o": "object",
        "S": "number",
    }
    assert rejected == [None, None]
