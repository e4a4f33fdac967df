"""Test column expressions on synthetic values."""

import html
from datetime import date
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from pagemill.functions import keys, page, text
from pagemill.functions.entities import decode_entities
from pagemill.functions.names import edit_patterns, fold_name


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to strings and maps each to its result."""

    def evaluate(function, values):
        df = spark.createDataFrame([(value,) for value in values], "value string")
        return dict(
            df.select("value", function(F.col("value")).alias("result")).collect()
        )

    return evaluate


CASES = {
    text.strip: {"\xa0\t a  b\n\u3000": "a  b", "": "", None: None},
    text.strip_to_null: {" \xa0": None, " a": "a", None: None},
    text.delete_breaks: {"a\n\tb \r": "ab \r"},
    text.escape_pattern: {r"a-b]\^$*.[+": r"a\-b\]\\\^\$\*\.[+"},
    text.null_as_text: {None: "None", "": ""},
    text.text_as_null: {"None": None, "none": "none"},
    text.words: {"AÑO 2020, ley_ñ": ["año", "ley", "ñ"], "12": [], None: []},
    text.parse_integer: {
        " 007\n": 7,
        "1234567890": None,
        "-1": None,
        "2.0": None,
        "": None,
    },
    text.parse_date: {
        "\xa029/02/2020": date(2020, 2, 29),
        "1900-01-01": date(1900, 1, 1),
        "29/02/2021": None,
        "1/2/2020": None,
        "2100-01-01": None,
        "2020-01-01 x": None,
    },
    keys.find_key: {
        "Expediente0123-D-2020": "0123-D-2020",
        "(antes 7-D-2001) 12/2019": "12/2019",
        "1-2-3-4": "2-3-4",
        "1-É-2": "1-É-2",
        "06/04/2014": "04/2014",
        "1-D-2020 bis": None,
    },
    keys.key_number: {
        "0123-D-2020": 123,
        "12/2019": 12,
        "9" * 30 + "/1": None,
        "x1/2": None,
    },
    keys.key_origin: {"1-C_2-2020": "C_2", "12/2019": None, "1-D": None},
    keys.key_year: {"1-D-02020": 2020, "12/2019": 2019, "1-D-2020\n": None},
    keys.base_name: {"/a/b\\c.json": "c.json", "D:\\a/b": "b", "a/": ""},
    keys.key_of_file_name: {
        "12-2019.json": "12/2019",
        "1-D-2.json": "1-D-2",
        "1-D-2.JSON": None,
    },
    keys.file_name_of_key: {"12/2019": "12-2019.json"},
    keys.year_of_file_name: {
        "a0020.json": "0020",
        "2020.json.tmp": None,
        "2020xjson": None,
    },
    page.page_of_url: {
        "https://x.example/r": 1,
        "https://x.example/r?porpagina=5&pagina=3&pagina=4#pagina=5": 3,
        "https://x.example/r#a?pagina=5": 1,
        "https://x.example/r?pagina=": None,
        None: None,
    },
    fold_name: {"Muñoz, Á.": "MUNOZA", "Mun\u0303oz": "MUNOZ", "1.": ""},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(apply, function):
    assert apply(function, CASES[function]) == CASES[function]


def test_decodes_all_named_entities(apply):
    texts = [f"a &{name} b" for name in html5]
    assert apply(decode_entities, texts) == {
        value: html.unescape(value) for value in texts
    }


def test_numeric_and_malformed_entities(apply):
    texts = [
        "&#209;&#xED&#X41;",
        "&#0;&#xD800;&#1114112;&#xFFFFFFFFFFFFFFFFF;&#99999999999;",
    ]
    texts += ["&#150;&#129;&#x1F600;", "&amp;lt; & &; &#; &#x; &nope;", "&ntildeo", "&"]
    assert apply(decode_entities, texts) == {
        value: html.unescape(value) for value in texts
    }


def test_edit_patterns_overlap_only_within_edit_distance_one(apply):
    patterns = apply(edit_patterns, ["ANA", "ANNA", "AA", "ANO", "NAA", "AAN", "A"])
    matches = {
        name
        for name, variants in patterns.items()
        if set(variants) & set(patterns["ANA"])
    }
    assert matches == {"ANA", "ANNA", "AA", "ANO"}
