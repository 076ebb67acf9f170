"""Tests for license scanning against a brute-force passage/template comparison. Copyright holders are fictional."""

import re
from functools import cache
from itertools import combinations
from random import Random

import pytest

from sluiceway.llm.license_templates import (
    BSD_2_CLAUSE,
    BSD_3_CLAUSE,
    MIT,
    MPL_HEADER,
    TEMPLATES,
)
from sluiceway.llm.licenses import scan_licenses
from tests.llm.brute_force import sliding_windows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    collect_and_check_passthrough,
    make_edge_case_docs,
    generate_words,
)


def normalize_words(text):
    return tuple(re.findall(r"[^\W_]+", text.lower().replace("https:", "http:")))


def bigrams(text):
    return set(sliding_windows(normalize_words(text), 2))


@cache
def passages(line, width):
    """Return the bigram set of every span of consecutive sentences and every window of ``width`` words."""
    bounds = [
        0,
        *[match.end() for match in re.finditer(r"[.!?][^\w\s]*\s", line)],
        len(line),
    ]
    span_bigrams = [
        bigrams(line[start:stop]) for start, stop in combinations(bounds, 2)
    ]
    return span_bigrams + [
        set(sliding_windows(window, 2))
        for window in sliding_windows(normalize_words(line), width)
    ]


def test_detects_licenses_regardless_of_formatting_and_none_in_edge_case_rows(spark):
    filler = " ".join(generate_words(Random(1), 400))
    commented_header = "\n".join(f" * {line}" for line in MPL_HEADER.splitlines())
    cases = {
        f"Copyright (c) 2020 Ada Vell and the people of Kell\r\n\r\n{MIT.upper().replace(' ', '  ')}": [
            "MIT"
        ],
        BSD_2_CLAUSE: ["BSD-2-Clause"],
        BSD_3_CLAUSE: ["BSD-3-Clause"],
        f"/*\n{commented_header}\n */\n{filler}": ["MPL-2.0"],
        f"{filler}\nReleased under the MIT Licence!\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        f"{filler}\n© 2021 Tarn Works. All Rights Reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "He studied under the MIT professor who had a driving license.": [],
    }
    rows = collect_and_check_passthrough(
        scan_licenses(
            make_documents_df(
                spark, [(1, text) for text in cases] + make_edge_case_docs()
            )
        ),
        ["license"],
    )
    assert [row.licenses for row in rows] == [
        *cases.values(),
        *[[]] * len(make_edge_case_docs()),
    ]
    assert all(
        (row.license, row.dice)
        == ((row.licenses[0], 1) if row.licenses else (None, None))
        for row in rows
    )


def test_detects_embedded_licenses_and_distinguishes_similar_templates(spark):
    filler = " ".join(generate_words(Random(3), 400))
    cases = {}
    for name, text in {
        "MIT": MIT,
        "BSD-2-Clause": BSD_2_CLAUSE,
        "BSD-3-Clause": BSD_3_CLAUSE,
    }.items():
        header, single_line = "\n".join(
            f"# {line}" for line in text.strip().splitlines()
        ), " ".join(text.split())
        layouts = [
            f"{header}\n{filler}",
            f"{filler}\n{text}",
            f"{filler} {single_line} {filler}",
            f"© 2020 Ada Vell {single_line}",
        ]
        cases |= dict.fromkeys(layouts, [name])
    cases |= {
        f"{filler}{BSD_3_CLAUSE}{MIT}{BSD_2_CLAUSE}{filler}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
            "MIT",
        ],
        f"{filler} released under the MIT License {filler}": ["MIT"],
        f"{filler}\nThis project is licensed under the\nMIT License.": ["MIT"],
        "Copyright 2021 Tarn Works. Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Released under the ISC License\n" * 300: ["ISC"],
        f"{filler}. This project is licensed under the Tarn Works License. {filler}": [],
    }
    rows = collect_and_check_passthrough(
        scan_licenses(make_documents_df(spark, enumerate(cases))), ["license"]
    )
    assert [row.licenses for row in rows] == list(cases.values())
    assert all(
        (row.license, row.dice)
        == ((row.licenses[0], 1) if row.licenses else (None, None))
        for row in rows
    )


def test_modified_license_has_same_dice_score_embedded_and_standalone(spark):
    filler, (grant, condition, disclaimer) = " ".join(
        generate_words(Random(4), 400)
    ), MIT.split("\n\n")
    extra_clause = " ".join(generate_words(Random(5), 30))
    texts = [
        "\n\n".join(parts)
        for parts in ([grant, disclaimer], [grant, condition, extra_clause, disclaimer])
    ]
    docs_df = make_documents_df(
        spark, enumerate(f"{filler}{text}{filler}" for text in texts)
    )
    expected = [
        2 * len(text_bigrams & bigrams(MIT)) / (len(text_bigrams) + len(bigrams(MIT)))
        for text_bigrams in map(bigrams, texts)
    ]
    rows = collect_and_check_passthrough(scan_licenses(docs_df), ["license"])
    assert [(row.licenses, row.dice) for row in rows] == [
        (["MIT"], dice) for dice in expected
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_matches_brute_force(spark, threshold):
    rng, texts = Random(2), []
    for _, template in rng.choices(TEMPLATES[:9], k=60) + rng.choices(TEMPLATES, k=140):
        words = template.split()
        words = words[: rng.randint(len(words) // 3, 2 * len(words))] + generate_words(
            rng, rng.choice([0, len(words) // 2])
        )
        texts.append(
            " ".join(
                replace_random_words(rng, words, rng.choice([0, len(words) // 15]))
            )
        )

    def find_best_match(text):
        negated_dice, name = min(
            (
                -2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                name,
            )
            for name, template_bigrams, width in prepared_templates
            for passage_bigrams in passages(text, width)
        )
        return (name, -negated_dice) if -negated_dice >= threshold else (None, None)

    prepared_templates = [
        (name, bigrams(text), len(normalize_words(text))) for name, text in TEMPLATES
    ]
    rows = collect_and_check_passthrough(
        scan_licenses(make_documents_df(spark, enumerate(texts)), threshold=threshold),
        ["license"],
    )
    assert [(row.license, row.dice) for row in rows] == [
        find_best_match(text) for text in texts
    ]


def test_accepts_empty_input_and_rejects_empty_templates(spark):
    assert scan_licenses(make_documents_df(spark, []), [("Own", "word")]).isEmpty()
    with pytest.raises(ValueError, match="Templates"):
        scan_licenses(make_documents_df(spark, []), [])
