"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the ``documents`` and
``labels`` tables. All stages but the last return the ``documents`` schema; extra columns are dropped.
A stage's output is written as Parquet to the shared directory and read back as the next stage's ``docs``.

Every stage accepts an empty table, nulls in any column, duplicate rows and texts of any length. Null
text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)

from sluiceway.llm.chosen_path import near_duplicate_groups
from sluiceway.llm.mixing import plan_mix, replicate_rows
from sluiceway.llm.queries import (
    tokenize_and_pack,
    read_corpus_table,
    assign_source_weights,
    toxicity_model,
)
from sluiceway.llm.substring_dedup import remove_repeated_passages
from sluiceway.llm.tasks import store
from sluiceway.llm.toxicity import score_toxicity
from sluiceway.workspace import release

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Empty texts are kept, and nothing is dropped if there are no labels."""
    return (
        score_toxicity(docs, toxicity_model(docs, sf_dir))
        .filter("toxicity < 0.5")
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Rows with no words or no id are not grouped."""
    deduped_df = near_duplicate_groups(docs).filter("kept").select(*COLUMNS)
    if (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .isEmpty()
    ):
        return deduped_df
    # Deduplicate by doc_id. Rows with a null id are distinct documents, so each gets a surrogate key.
    doc_window = Window.partitionBy("doc_id", "own_number").orderBy(xxhash64(*COLUMNS))
    keyed_df = deduped_df.withColumn(
        "own_number", when(col("doc_id").isNull(), monotonically_increasing_id())
    )
    return (
        keyed_df.withColumn("place", row_number().over(doc_window))
        .filter("place = 1")
        .select(*COLUMNS)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents whose words are all removed."""
    deduped_df = remove_repeated_passages(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped_df.withColumn(
        "n_chars", expr("if(n_removed > 0, length(text), n_chars)")
    ).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their id; empty texts are dropped."""
    return replicate_rows(plan_mix(docs, assign_source_weights(docs))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and assign each of its chunks a position in a sequence."""
    return tokenize_and_pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = store(stage(spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs
