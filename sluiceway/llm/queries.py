"""Report queries that run each operator on the tables in a data directory and return a compact result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    substring_index,
    trim,
    when,
)

from sluiceway.llm.chosen_path import near_duplicate_groups
from sluiceway.llm.corpus import text_bytes
from sluiceway.llm.licenses import scan_licenses
from sluiceway.llm.mixing import plan_mix
from sluiceway.llm.order_minhash import add_fingerprints, fingerprint_to_hex
from sluiceway.llm.packing import pack_pieces
from sluiceway.llm.quality import BASE_COUNTS, apply_quality_rules
from sluiceway.llm.substring_dedup import remove_repeated_passages
from sluiceway.llm.suffix_dedup import remove_repeated_bytes
from sluiceway.llm.tokenization import tokenize
from sluiceway.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from sluiceway.llm.warc import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    base32_sha1,
    read_archives,
    write_archives,
)
from sluiceway.operators.ordered import add_row_numbers
from sluiceway.sources.warehouse import get_table_path
from sluiceway.workspace import new_folder

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = [5, 2, 1]


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(get_table_path(data_dir, table))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` that have labels in ``data_dir``, excluding the holdout set."""
    return train_toxicity_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", start=0
    )
    weight_index = (col("place") % len(SOURCE_WEIGHTS)).cast("int")
    return sources.select(
        "source", get(lit(SOURCE_WEIGHTS), weight_index).alias("weight")
    )


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's placement with a checksum instead of its token ids.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize(docs, tokenizer_file, END_OF_DOCUMENT)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint as a hex string."""
    fingerprinted = add_fingerprints(read_corpus_table(spark, data_dir, "documents"))
    return fingerprinted.select(
        "doc_id", fingerprint_to_hex(col("fingerprint")).alias("fingerprint")
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base quality rules and the perplexity range for its language."""
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    perplexity_columns = ["perplexity", "lowest_perplexity", "highest_perplexity"]
    return evaluated.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", *perplexity_columns
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus, and hash the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_bytes = length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on five-word shingles, and keep the first of each group."""
    grouped = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 4096 tokens."""
    return tokenize_and_pack(read_corpus_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses whose text or notice appears in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "dice", array_join("licenses", " ").alias("licenses")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, using revisit records for duplicates, and read the records back."""
    archive_dir = new_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    headers = col("headers")
    is_response = col("record_type") == "response"
    declared_size = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_archives(spark, archive_dir).select(
        headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        when(is_response, base32_sha1(col("payload")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        headers[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the same size as the corpus, with sources weighted by ``SOURCE_WEIGHTS``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_source_weights(docs))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


REPORTS = (
    substring_dedup,
    document_fingerprints,
    perplexity_quality,
    suffix_array_dedup,
    near_dedup,
    toxicity_scores,
    sequence_packing,
    license_scan,
    warc_round_trip,
    source_mix,
)
