"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from sluiceway.llm.arrays import Ragged, concat_ranges
from sluiceway.llm.tasks import MEGABYTE, text_chunks
from sluiceway.operators.sizes import estimated_bytes, repartition_for_parallelism

SEQUENCE_TOKENS = 4096

_TEXT_PER_CHUNK = 4 * MEGABYTE
_TEXTS_PER_CALL = 256
_MOST_CACHED_WORDS = 2_000_000

# Larger tasks get more reuse out of their word cache.
_INPUT_PER_TASK = 128 * MEGABYTE

# Synthetic text with every kind of ASCII whitespace, used to detect whitespace-sensitive tokenizers.
_PROBE = " The first word,  it's\n\n12 3.5\t(naïve)\r\nend\v- \f. "


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> Ragged:
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, _TEXTS_PER_CALL)
    )
    ids = [encoding.ids for encoding in chain.from_iterable(encoded_batches)]
    return Ragged(
        np.fromiter(chain.from_iterable(ids), "<u4"),
        np.fromiter(map(len, ids), np.int64),
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check whether word-by-word encoding matches full-text encoding, as it does if whitespace is discarded."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    ids_match = np.array_equal(
        _encode(tokenizer, [_PROBE]).values, _encode(tokenizer, _PROBE.split()).values
    )
    return ids_match and all(token.split() == [token] for token in added_tokens)


class _WordCache:
    """Caches token ids per distinct word, which is several times faster than encoding the full text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._clear()

    def _clear(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), _encode(
            self._tokenizer, []
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and adding cache misses. ``words`` must be distinct."""
        if (
            len(self._words) > _MOST_CACHED_WORDS
            or self._words.nbytes > 32 * _MOST_CACHED_WORDS
        ):
            self._clear()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = _encode(self._tokenizer, new_words.to_pylist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = Ragged(
            np.append(self._ids.values, new_ids.values),
            np.append(self._ids.counts, new_ids.counts),
        )
        return cache_indices

    def encode(self, texts: pa.Array) -> Ragged:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary.cast(pa.large_string()))
        word_indices = dict_encoded.indices.to_numpy()
        starts = self._ids.starts()[cache_indices][word_indices]
        counts = self._ids.counts[cache_indices][word_indices]
        tokens_per_text = (
            Ragged(counts, words.value_lengths().to_numpy()).sums().astype(np.int64)
        )
        return Ragged(self._ids.values[concat_ranges(starts, counts)], tokens_per_text)


def _split_token_ids(doc_ids: pa.Array, ids: Ragged, max_tokens: int) -> pa.RecordBatch:
    piece_counts = -(-ids.counts // max_tokens)
    rows = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    starts = piece_indices * max_tokens
    lengths = np.minimum(ids.counts[rows] - starts, max_tokens)
    offsets = (4 * np.append(0, np.cumsum(lengths))).astype(np.int32)
    packed_ids = pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(ids.values)]
    )
    columns = [
        doc_ids.take(rows),
        piece_indices.astype(np.int32),
        starts,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Encode each text without special tokens, append ``eos_id``, and split into pieces of up to ``max_tokens``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver. Returns one row
    per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length``,
    and ``ids`` as little-endian unsigned 32-bit integers.

    Each input row is a separate document, even if its id is null or duplicated. A null or empty text yields
    one piece containing only the EOS token. Texts are never truncated. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_tokenizer_json = sc.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(broadcast_tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = (
            _WordCache(tokenizer) if _encodes_words_independently(tokenizer) else None
        )
        for chunk in text_chunks(batches, _TEXT_PER_CHUNK):
            ids = (
                cache.encode(chunk["text"])
                if cache
                else _encode(tokenizer, chunk["text"].to_pylist())
            )
            yield _split_token_ids(
                chunk["doc_id"], ids.padded(0, 1, eos_id), max_tokens
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    num_partitions = min(
        max(sc.defaultParallelism, estimated_bytes(docs) // _INPUT_PER_TASK), 2**31 - 1
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return (
        repartition_for_parallelism(texts, by="text")
        .coalesce(num_partitions)
        .mapInArrow(tokenize_partition, schema)
    )
