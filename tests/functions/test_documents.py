"""Tests for JSON parsing. The malformed documents are synthetic."""

from pyspark.sql.functions import isnotnull

from assaymill.functions.documents import json_type, parse_document, text_at
from assaymill.models.silver import sent_items
from tests.support import evaluate, create_df


def test_parse_document_requires_single_valid_json_value(spark):
    valid = [
        "{}",
        ' {"a": [1, {"a": 2}]}\n',
        "null",
        "7",
        '"text"',
        "[]",
        '{"a": 1, "A": 2}',
    ]
    invalid = [
        None,
        "",
        " ",
        '{"a": 1',
        "{'a': 1}",
        '{"a": 1,}',
        "NaN",
        "01",
        '{"a": "\n"}',
    ]
    duplicate_keys = ['{"a": 1, "a": 2}', '[{"b": {"a": 1, "\\u0061": 2}}]']
    trailing = [
        "{}{}",
        "{} x",
        "{}]",
        "{}}",
        "{},",
        "{},1",
        "{},1]",
        "1 2",
        "null,null]",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        invalid + duplicate_keys + trailing, False
    )
    assert evaluate(spark, isnotnull(parse_document("text")), expected) == expected


def test_large_document_is_not_truncated(spark):
    document = '{"note": "' + "größe " * 300_000 + '", "a": "last"}'
    assert evaluate(
        spark, text_at(parse_document("text"), "text", "$.a"), [document]
    ) == {document: "last"}


def test_text_at_returns_non_string_fields_as_compact_json(spark):
    expected = {
        '{"a": "x\\ty"}': "x\ty",
        '{"a": "10 OFF"}': "10 OFF",
        '{"a": true}': "true",
        '{"a": 2.0}': "2.0",
        '{"a": 12345678.5}': "12345678.5",
        '{"b": "\\" 1", "a": -12345678901234567890.10}': "-12345678901234567890.10",
        '{"a": 1e999}': "1e999",
        '{"a": [1.50, "2.50", {"3e0": 4E+0}]}': '[1.50,"2.50",{"3e0":4E+0}]',
        '{"a": {"z": [1, 2], "b": null}}': '{"z":[1,2],"b":null}',
        **dict.fromkeys(['{"a": null}', '{"A": 1}', '[{"a": 1}]', '{"a": 1} x']),
    }
    assert (
        evaluate(spark, text_at(parse_document("text"), "text", "$.a"), expected)
        == expected
    )


def test_json_types(spark):
    expected = {
        "{}": "object",
        "[1]": "array",
        '"1"': "string",
        "true": "boolean",
        "null": "null",
    }
    expected |= dict.fromkeys(["1", "1.5", "1e999", "9" * 50], "number")
    assert evaluate(spark, json_type(parse_document("text")), expected) == expected


def test_parser_limits_nesting_depth_and_number_length(spark):
    expected = {"[" * depth + "]" * depth: depth < 1000 for depth in (999, 1000)}
    expected |= {"9" * digits: digits <= 1000 for digits in (1000, 1001)}
    assert evaluate(spark, isnotnull(parse_document("text")), expected) == expected


def test_item_numbers_are_parsed_without_precision_loss(spark):
    item = '{"product_id": 9007199254740993e0, "qty": 2.4999999999999999999e0}'
    note = "\\n" * 100_000
    payload = (
        f'{{"note": "{note}", "items": [{item}, 7.5, {{"product_id": 1, "qty": 2.5}}]}}'
    )
    df = create_df(spark, [(payload,)], "payload_text string")
    parsed_df = df.withColumn("payload", parse_document("payload_text"))
    (items,) = parsed_df.select(sent_items()).first()
    assert items == [(9007199254740993, 2), (None, None), (1, 3)]
