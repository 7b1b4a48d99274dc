"""Tests for strict JSON parsing. The malformed documents are intentional."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions import strict_json as js
from quayside.functions.numbers import coerce_int, round_to_decimal, whole_number
from tests.support import evaluate

DOCUMENT = (
    '{"a": 1.5, "b": [{"c": "x\\n"}, {"c": null}], "d": {"e": true}, "f": [[-2e3]]}'
)
JSON_EDGE_CASES = [
    *[
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        "{}",
        " {} \n",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ],
    *[
        '{"a": 1,}',
        '{"a": 1}}',
        '{"a": 1}}}',
        '{"a": 1}]',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
    ],
    *[
        '{"a": 1}, "b": 2',
        '{"a": 1} // x',
        '{"z": "\t"}',
        '{"z": "\\q"}',
        '{"a": "x", "z": tru}',
    ],
    *[
        '{"a": 1, "a": 2}',
        '{"a": "x", "d": {"e": 1, "e": 2}}',
        "\N{BYTE ORDER MARK}{}",
        "<html>",
    ],
    '{}, "end of document 7c1e52b9": null}} junk',
]


def is_json(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def mutations(count):
    rng = random.Random(1)
    for _ in range(count):
        start = rng.randrange(len(DOCUMENT) + 1)
        end = start + rng.choice([0, 1, 1, 2, 9, 100])
        yield DOCUMENT[:start] + rng.choice([*'{}[],:"0 ', ""]) + DOCUMENT[end:]


def read(reader, texts):
    return evaluate(lambda text: js.parse(text, "VARIANT", reader), texts)


@pytest.mark.parametrize(
    "schema",
    [
        "STRUCT<a: DOUBLE, b: ARRAY<STRUCT<c: STRING>>, d: VARIANT, f: ARRAY<ARRAY<INT>>>",
        "STRUCT<>",
        "ARRAY<STRUCT<>>",
        "VARIANT",
    ],
)
def test_parse_accepts_valid_and_rejects_invalid_json_for_any_schema(schema):
    texts = [DOCUMENT, *JSON_EDGE_CASES, *mutations(600)]
    parsed = evaluate(lambda text: js.parse(text, schema, lambda _: F.lit(True)), texts)
    assert [
        text for text, valid in zip(texts, parsed) if bool(valid) != is_json(text)
    ] == []


def test_type_mismatch_does_not_affect_other_fields():
    texts = [
        '{"a": "7", "b": 1}',
        '{"a": 7.0, "b": 1}',
        '{"a": [7], "b": 1}',
        '{"A": 7, "b": 1}',
    ]
    texts.append('{"a": 2147483648, "b": 1}')
    parsed = evaluate(lambda text: js.parse(text, "STRUCT<a: INT, b: INT>"), texts)
    assert parsed == [{"a": None, "b": 1}] * len(texts)


def test_duplicate_key_uses_last_value():
    texts = ['{"a": 1, "a": 2}']
    assert evaluate(lambda text: js.parse(text, "STRUCT<a: INT>"), texts) == [{"a": 2}]
    assert read(lambda value: js.parse_entries(value, js.number), texts) == [
        [{"key": "a", "value": 2}]
    ]


def test_duplicate_key_uses_last_value_even_on_type_mismatch():
    schema = "STRUCT<a: INT, b: DOUBLE, c: STRUCT<d: STRING>, e: ARRAY<STRUCT<a: INT>>>"
    cases = {
        '{"a": 9, "a": "none", "b": 5, "b": "n/a"}': {},
        '{"a": "none", "a": 9, "b": 0.1}': {"a": 9, "b": 0.1},
        '{"a": 9, "a": 8.0, "b": 1e300}': {"b": 1e300},
        '{"c": {"d": "usd"}, "c": "gone", "e": [], "e": 1}': {},
        '{"e": [{"a": 3, "a": "x"}, {"a": 4}, null]}': {
            "e": [{"a": None}, {"a": 4}, None]
        },
    }
    parsed = evaluate(lambda text: js.parse(text, schema), list(cases))
    assert parsed == [dict.fromkeys("abce") | fields for fields in cases.values()]


def test_extract_records_tolerates_non_object_elements():
    def extract_ids(text):
        value = js.parse(text, "STRUCT<rows: ARRAY<STRUCT<id: INT>>>")
        return js.extract_records(text, value, "$.rows", "STRUCT<id: INT>")["id"]

    texts = [
        '{"rows": [{"id": 1}, 5, null, [], "x", {"id": 2}]}',
        '{"rows": {"id": 1}}',
        "{}",
    ]
    assert evaluate(extract_ids, texts) == [[1, None, None, None, None, 2], None, None]


def test_has_key_distinguishes_null_value_from_missing_key():
    def has_a(text):
        return js.has_key(text, js.parse(text, "STRUCT<a: INT>"), "a")

    assert evaluate(has_a, ['{"a": 1}', '{"a": null}', '{"b": {"a": 1}}']) == [
        True,
        True,
        False,
    ]


def test_string_readers_return_null_for_other_types():
    assert read(js.string, ['"7"', "7", "null", '["7"]']) == ["7", None, None, None]
    texts = ['["a", ""]', "[]", '["a", 1]', '["a", null]', "[null]", '[["a"]]', '"a"']
    assert read(js.strings, texts) == [["a", ""], [], None, None, None, None, None]


def test_decimals_are_rounded_from_exact_literal():
    texts = [
        "2.675",
        "-0.125",
        "0.124999999999999999999",
        "1.5e1",
        "99999999.995",
        '"1"',
        "true",
    ]
    expected = [*map(Decimal, ["2.68", "-0.13", "0.12", "15"]), None, None, None]
    assert read(lambda value: js.number(value, "decimal(10,2)"), texts) == expected


def read_digits(reader, numbers):
    def extract_literal(text):
        return js.extract_number_literal(
            text, "n", js.parse(text, "STRUCT<n: VARIANT>")["n"]
        )

    texts = [f'{{"s": "1e1 \\" 2", "n": 5e0, "n": {number}}}' for number in numbers]
    return evaluate(lambda text: reader(extract_literal(text)), texts)


def test_whole_number_accepts_integers_in_any_notation():
    texts = [
        "1.5e3",
        "7.0",
        str(2**63 - 1),
        "-9.007199254740993e15",
        "0e999999999999",
        "120e-1",
    ]
    assert read_digits(whole_number, texts) == [
        1500,
        7,
        2**63 - 1,
        -9007199254740993,
        0,
        12,
    ]
    texts = [str(2**63), "1.5", '"7"', "1e-30", "1e-999999999", "1e999", f"1.{1:023}"]
    assert read_digits(whole_number, texts) == [None] * len(texts)


def test_numeric_conversion_avoids_intermediate_rounding():
    texts = [
        "1.0049999999999999999e0",
        "1.005e0",
        "-0.125",
        "1e-400",
        "99999999.995",
        "1e400",
    ]
    expected = [*map(Decimal, ["1.00", "1.01", "-0.13", "0"]), None, None]
    assert (
        read_digits(lambda number: round_to_decimal(number, 10, 2), texts) == expected
    )
    texts = [
        "0.99999999999999999999",
        "-2.99999999999999999999e1",
        "2147483647.9999999999",
    ]
    assert evaluate(coerce_int, texts) == [0, -29, 2147483647]


def test_plain_and_scientific_notation_give_same_result():
    literals = [
        "0",
        "-0",
        "-0.004",
        "-0.005",
        "2.675",
        "99999999.994",
        "99999999.995",
        "9" * 18,
    ]
    literals += [f"1.004{'9' * 15}", f"1.004{'9' * 16}", str(-(2**63)), str(2**63)]
    for reader in (whole_number, lambda number: round_to_decimal(number, 10, 2)):
        assert evaluate(reader, literals) == evaluate(
            reader, [f"{text}e0" for text in literals]
        )


def test_empty_and_truthy_values():
    empty = ["null", '""', "[]", "{ }"]
    falsy = ["false", "0", "0.00", "0e0"]
    truthy = ['"0"', "[0]"]
    assert read(js.is_empty, empty + falsy + truthy) == [True] * 4 + [False] * 6
    assert read(js.is_truthy, empty + falsy + truthy) == [False] * 8 + [True] * 2
