import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    alphanumeric,
    documents,
    make_edge_case_rows,
    to_sorted_tuples,
)
from trendspark.llm.license_templates import TEMPLATES
from trendspark.llm.licenses import Automaton, scan_licenses

# The copyright holder in this notice is fictitious.
ISC_LICENSE_TEXT = """Copyright (c) 2031 Example Makers. Permission to use, copy, modify, and/or distribute this
software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies."""


def scan(templates, *texts: str) -> list[list[dict]]:
    return (
        Automaton.compile(templates)
        .scan([text.encode() for text in texts])["licenses"]
        .to_pylist()
    )


def test_optional_and_variable_regions_may_vary_but_required_words_must_match():
    minimal_text = ISC_LICENSE_TEXT[ISC_LICENSE_TEXT.index("Permission") :].replace(
        "and/or", "and"
    )
    full_matches, minimal_matches, altered_matches = scan(
        TEMPLATES,
        f"Intro. {ISC_LICENSE_TEXT}",
        minimal_text.upper(),
        ISC_LICENSE_TEXT.replace("any", "any good"),
    )
    assert [
        (match["label"], match["start"], match["wording"]) for match in full_matches
    ] == [("isc", 1, 1.0)]
    assert [(match["label"], match["end"]) for match in minimal_matches] == [
        ("isc", len(alphanumeric(minimal_text)))
    ]
    assert 0.9 < minimal_matches[0]["wording"] < 1
    assert altered_matches == []


def test_similar_notices_get_distinct_labels():
    names = ["CC BY 4.0", "CC BY-SA 3.0", "the GNU General Public License v2"]
    results = scan(TEMPLATES, *(f"Licensed under {name}" for name in names))
    assert [[match["label"] for match in matches] for matches in results] == [
        ["cc-by"],
        ["cc-by-sa"],
        ["gpl-2"],
    ]


def test_matches_do_not_span_document_boundaries():
    assert scan(TEMPLATES, "under the", "MIT license") == [[], []]


@given(st.text("abcd", max_size=14))
@settings(deadline=None, max_examples=300)
def test_automaton_matches_equivalent_regex(letters):
    markup = (
        '<<var;name="lead">> a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>'
        '<<var;name="x";words="1-2">> <<var;name="y";match="c d|b">> a'
    )
    pattern = re.compile("a(bc?)?.{1,2}(cd|b)a")
    (matches,) = scan([("x", markup)], " ".join(letters))
    assert bool(matches) == bool(pattern.search(letters))
    assert all(
        pattern.fullmatch(letters[match["start"] : match["end"]]) for match in matches
    )


@given(
    st.lists(st.sampled_from(["a", "b", "xy", "ééé"]), max_size=9),
    st.sampled_from(["{0,5}", "{4,7}", "{3}", "{6,}", *"*+?"]),
)
@settings(deadline=None, max_examples=500)
def test_variable_region_respects_quantifier_bounds(words, quantifier):
    (matches,) = scan(
        [("x", f'a <<var;name="x";original="some "words"";match=".{quantifier}">> b')],
        ", ".join(words),
    )
    pairs = [
        (i, j)
        for j in range(len(words))
        for i in range(j)
        if (words[i], words[j]) == ("a", "b")
    ]
    expected = {
        (i, j + 1)
        for i, j in pairs
        if re.fullmatch(f".{quantifier}", " ".join(words[i + 1 : j]))
    }
    assert (
        bool(matches) == bool(expected)
        and {(match["start"], match["end"]) for match in matches} <= expected
    )


def test_variable_regions_may_be_empty_long_or_unbounded():
    templates = [
        (pattern, f'begin <<var;name="x";match="{pattern}">> end')
        for pattern in (".{0,5000}", "(.+)")
    ]
    results = scan(
        templates,
        *(f"begin {'word ' * count}end" for count in (0, 21, 1000, 1001)),
        "begin " * 50_000,
    )
    labels = [[match["label"] for match in matches] for matches in results]
    assert labels == [
        [".{0,5000}"],
        [".{0,5000}", "(.+)"],
        [".{0,5000}", "(.+)"],
        ["(.+)"],
        [],
    ]


def test_matches_long_copyright_holder_and_unicode_punctuation():
    license_text = re.sub(
        "<<.*?>>",
        "",
        dict(TEMPLATES)["bsd-2"].replace(
            '<<var;name="holder";match=".+">>', "one " * 300
        ),
    )
    results = scan(
        TEMPLATES,
        license_text,
        license_text.replace('"as is"', "“AS\u00a0IS”"),
        "‘CC BY–NC’ and cc by nc",
    )
    actual = [
        [(match["label"], match["start"], match["plain"]) for match in matches]
        for matches in results
    ]
    assert actual == [
        [("bsd-2", 0, True)],
        [("bsd-2", 0, False)],
        [("cc-by-nc", 0, False), ("cc-by-nc", 3, True)],
    ]


@pytest.mark.parametrize("pattern", ["[0-9]+", r"\d", "a?b", "(a|b) c", ".", "a.*"])
def test_rejects_unsupported_pattern(pattern):
    with pytest.raises(ValueError, match="cannot be compiled"):
        Automaton.compile([("x", f'version <<var;name="x";match="{pattern}">>')])


@pytest.mark.parametrize(
    "markup", ["", "a <<endOptional>>", "a <<beginOptional>> b", '<<var;name="x">>']
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton.compile([("x", markup)])


def test_finds_license_at_end_of_edge_case_documents(spark):
    rows = [
        (doc_id, text and text.strip() and f"{text} CC-BY-NC")
        for doc_id, text in make_edge_case_rows(random.Random(1))
    ]
    result_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "n_words", "licenses.start", "key"
    )
    word_counts = [len(alphanumeric(text)) for _, text in rows]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (row[0], n, [n - 3] if n else [], "mine") for row, n in zip(rows, word_counts)
    )
