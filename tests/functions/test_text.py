"""Tests for text normalization. The names and email addresses are synthetic."""

from pyspark.sql.functions import col, reverse

from assaymill.functions import text
from assaymill.functions.countries import COUNTRY_SPELLINGS, country_code
from tests.support import evaluate


def test_title_case_capitalizes_after_whitespace_and_most_punctuation(spark):
    expected = {
        " mary-jane  mcNAB ": "Mary-Jane  Mcnab",
        "o'NEIL d`arc a=b": "O'neil D`arc A=b",
        "a.b_c/d(e)": "A.B_C/D(E)",
        "\tada\nquill": "\tAda\nQuill",
        "éLODIE жАННА 뉘렌": "Élodie Жанна 뉘렌",
        "a\u00a0b 2nd": "A\u00a0b 2nd",
        "": "",
        None: None,
    }
    assert evaluate(spark, text.title_case("text"), expected) == expected


def test_repaired_email_normalizes_valid_and_nulls_invalid_addresses(spark):
    invalid = [
        None,
        "",
        "ada",
        "ada@shop",
        "a@shop.e",
        "é@shop.example",
        "a@shop.example\n",
    ]
    expected = {
        " Ada.Q+1@Shop.Example ": "ada.q+1@shop.example",
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, text.repaired_email("text"), expected) == expected
    assert evaluate(spark, text.is_valid_email("text"), invalid) == dict.fromkeys(
        invalid, False
    )


def test_only_spaces_count_as_blank_or_padding(spark):
    defaults = {None: "-", "": "-", "  ": "-", " a ": "a", "\t": "\t"}
    assert evaluate(spark, text.default_if_blank("text", "-"), defaults) == defaults
    padding = {
        " a": True,
        "a ": True,
        " ": True,
        "": False,
        "a b": False,
        "\ta": False,
        None: None,
    }
    assert evaluate(spark, text.is_padded("text"), padding) == padding


def test_values_outside_allowlist_use_default(spark):
    expected = {" WEB ": "web", "kiosk": "other", "": "other", None: "other"}
    assert (
        evaluate(spark, text.normalize_to_allowed("text", ["web"], "other"), expected)
        == expected
    )


def test_country_code_maps_all_known_spellings(spark):
    expected = {
        f" {spelling.lower()} ": code
        for code, spellings in COUNTRY_SPELLINGS.items()
        for spelling in (code, *spellings)
    } | dict.fromkeys([None, "", "España", "U.S.A", "\tUS"], "XX")
    assert evaluate(spark, country_code("text"), expected) == expected


def test_expressions_are_cached_for_column_names_but_not_column_objects(spark):
    assert text.title_case("text") is text.title_case("text")
    assert evaluate(spark, text.title_case(col("text")), ["ab"]) == {"ab": "Ab"}
    assert evaluate(spark, text.title_case(reverse("text")), ["ab"]) == {"ab": "Ba"}
