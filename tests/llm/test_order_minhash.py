"""Tests for Order MinHash: sensitivity to edits, order and repetition, and parity with a SQL reference."""

from random import Random

from pyspark.sql.functions import col

from sluiceway.llm.order_minhash import (
    add_fingerprints,
    fingerprint_to_hex,
    fingerprint_similarity,
    order_minhash,
)
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    collect_and_check_passthrough,
    make_edge_case_docs,
    generate_words,
)
from tests.support import get_physical_plan, table


def compute_similarities(spark, pairs, **options):
    pairs_df = table(
        spark, [map(" ".join, pair) for pair in pairs], "a STRING, b STRING"
    )
    fingerprints_df = pairs_df.select(
        *[order_minhash(col(column), **options).alias(column) for column in "ab"]
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    ]


def test_fingerprint_matches_window_function_reference(spark):
    text_df = table(
        spark,
        [(" ".join(generate_words(Random(1), 400, vocabulary=12)),)],
        "text STRING",
    )
    expected_df = spark.sql(
        """
        WITH words AS (SELECT posexplode(split(text, ' ')) AS (at, word) FROM {text}),
        kmers AS (SELECT at, xxhash64(word, lead(word) OVER (ORDER BY at)) >> 32 AS kmer FROM words),
        ranked AS (SELECT at, xxhash64(kmer, row_number() OVER (PARTITION BY kmer ORDER BY at) - 1) >> 32 AS rank
                   FROM kmers WHERE at < 399),
        slotted AS (SELECT *, (rank + 2147483648) div 268435456 AS slot FROM ranked),
        placed AS (SELECT *, row_number() OVER (PARTITION BY slot ORDER BY rank) AS place FROM slotted)
        SELECT hash(sort_array(collect_list(struct(at, rank))).rank) FROM placed WHERE place <= 3
        GROUP BY slot ORDER BY slot""",
        text=text_df,
    )
    assert add_fingerprints(text_df, picks=3, slots=16).first().fingerprint == [
        row[0] for row in expected_df.collect()
    ]


def test_similarity_decreases_with_edit_count(spark):
    rng = Random(2)
    words = generate_words(rng, 2000)
    scores = compute_similarities(
        spark,
        [
            (words, replace_random_words(rng, words, edits))
            for edits in (0, 20, 100, 400, 2000)
        ],
        slots=256,
    )
    assert (
        scores[0]
        == 1
        > scores[1]
        > 0.85
        > scores[2]
        > 0.5
        > scores[3]
        > 0.1
        > scores[4]
        == 0
    )


def test_order_and_repetition_affect_similarity_of_equal_word_sets(spark):
    words = [f"w{i}" for i in range(1000)]
    pairs = [
        (words, words[::-1]),
        (["a"] * 900 + ["b"] * 100, ["a"] * 100 + ["b"] * 900),
        ([], []),
        (["a"], []),
    ]
    reordered, reweighted, both_empty, one_empty = compute_similarities(
        spark, pairs, k=1
    )
    assert (reordered, both_empty, one_empty) == (0, 1, 0) and reweighted < 0.1
    assert compute_similarities(spark, pairs[:1], k=1, picks=1) == [1]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_docs()
    fingerprints_df = add_fingerprints(make_documents_df(spark, docs)).withColumn(
        "hex", fingerprint_to_hex(col("fingerprint"))
    )
    hex_by_text = {
        (text or "").strip(): row.hex
        for (_, text), row in zip(
            docs, collect_and_check_passthrough(fingerprints_df, ["fingerprint"])
        )
    }
    assert (
        len(set(hex_by_text.values()))
        == len(hex_by_text)
        == fingerprints_df.select("hex").distinct().count()
    )
    assert hex_by_text[""] == "0" * 512
    assert (
        "Python" not in get_physical_plan(fingerprints_df)
        and add_fingerprints(make_documents_df(spark, [])).isEmpty()
    )
