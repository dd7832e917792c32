"""Tokenize text with an Arrow UDF backed by the installed tokenizer libraries.

The vocabulary is broadcast once per application and loaded once per Python worker.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import cache, partial
from itertools import pairwise
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lmfeed.session import configured, ship_package
from lmfeed.settings import DEFAULTS, require_positive
from lmfeed.vocabulary import Vocabulary, is_json_vocabulary

Encoder = Callable[[str], Sequence[int]]

# Pre-tokenization regex for byte-level BPE. Alternatives that need no lookahead share one
# group, which lets the regex engine match them without backtracking.
BYTE_LEVEL_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

BATCH_BYTES_PER_TEXT = 32 << 10

_broadcasts: WeakKeyDictionary = WeakKeyDictionary()
_worker_encoders: dict[tuple[str, Callable], object] = {}


def encode(
    spark: SparkSession,
    text: Column | str,
    vocabulary: Vocabulary,
    keep: int | None = None,
    batch_size: int = DEFAULTS.encode_batch_size,
) -> Column:
    """Encode whole texts to ``struct<token_ids array<int>, token_count int>``.

    Null is empty text and no token is added. ``token_count`` is always the full count, while
    ``keep`` limits the ids that travel back to the JVM. ``batch_size`` texts go at once.
    """
    require_positive(batch_size=batch_size)
    get_encoder = broadcast_encoder(spark, vocabulary.read(spark), load_encoder)

    @F.arrow_udf("token_ids array<int>, token_count int")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return _encode_array(texts, get_encoder(), keep, batch_size)

    return encode_texts(text)


def limit_batch_size(spark: SparkSession, batch_size: int) -> AbstractContextManager:
    """Return a context manager that caps Parquet reader and Arrow batches at ``batch_size`` rows.

    Arrow batches are also capped at ``batch_size * BATCH_BYTES_PER_TEXT`` bytes (at most 1 GiB),
    so batches of long texts have fewer rows. Spark's defaults allow 10,000 rows and 64 MB per
    batch, with several copies in memory per core.
    """
    require_positive(batch_size=batch_size)
    max_bytes = min(batch_size * BATCH_BYTES_PER_TEXT, 1 << 30)
    limits = {
        "spark.sql.parquet.columnarReaderBatchSize": batch_size,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_size,
        "spark.sql.execution.arrow.maxBytesPerBatch": max_bytes,
    }
    return configured(spark, limits)


def broadcast_encoder[T](
    spark: SparkSession, content: bytes, load: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast ``content`` and return a getter that caches ``load(content)`` on each worker."""
    ship_package(spark)
    digest = hashlib.sha256(content).hexdigest()
    broadcast_cache = _broadcasts.setdefault(spark.sparkContext, {})
    if digest not in broadcast_cache:
        broadcast_cache[digest] = spark.sparkContext.broadcast(content)
    return partial(_get_worker_encoder, digest, broadcast_cache[digest], load)


def _get_worker_encoder[T](
    digest: str, content: Broadcast, load: Callable[[bytes], T]
) -> T:
    if (digest, load) not in _worker_encoders:
        _worker_encoders[digest, load] = load(content.value)
    return _worker_encoders[digest, load]


def _encode_array(
    texts: pa.Array, encoder: Encoder, keep: int | None, batch_size: int
) -> pa.Array:
    """Encode each distinct text once, since source code corpora contain many duplicates."""
    dict_array = texts.cast(pa.large_binary()).fill_null(b"").dictionary_encode()
    offsets = range(0, max(len(dict_array.dictionary), 1), batch_size)
    batches = [
        _encode_batch(dict_array.dictionary.slice(i, batch_size), encoder, keep)
        for i in offsets
    ]
    return pa.concat_arrays(batches).take(dict_array.indices)


def _encode_batch(texts: pa.Array, encoder: Encoder, keep: int | None) -> pa.Array:
    counts, id_arrays = [], [np.empty(0, np.int32)]
    for raw in texts:
        # Spark strings may contain invalid UTF-8, which must not fail the task.
        ids = encoder(raw.as_py().decode(errors="replace"))
        counts.append(len(ids))
        id_arrays.append(np.array(ids[:keep], np.int32))
    offsets = pa.array(np.cumsum([len(ids) for ids in id_arrays]), pa.int32())
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(offsets, np.concatenate(id_arrays)),
            pa.array(counts, pa.int32()),
        ],
        ["token_ids", "token_count"],
    )


def load_encoder(content: bytes) -> Encoder:
    """Build the fastest available encoder from the contents of a vocabulary file."""
    if not is_json_vocabulary(content):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=content).encode
    config = json.loads(content)
    if _is_plain_byte_level_bpe(config):
        return _build_tiktoken_encoder(config, content)
    return _build_tokenizers_encoder(content)


def _build_tokenizers_encoder(content: bytes) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
        0
    ].ids


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for standard byte-level BPE whose ids follow merge order and can be used as ranks."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    incompatibilities = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token.get(key)
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        ),
        *(
            b.startswith(a)
            for a, b in pairwise(sorted(token["content"] for token in added_tokens))
        ),
        not byte_alphabet().keys() <= model["vocab"].keys(),
    ]
    if any(incompatibilities):
        return False
    merged_ids = [model["vocab"][token] for token in _merged_tokens(model)]
    return all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))


def _merged_tokens(model: dict) -> list[str]:
    return ["".join(merge).replace(" ", "") for merge in model["merges"]]


@cache
def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies.

    Visible Latin-1 characters map to their own byte values. The remaining bytes are assigned
    consecutive code points starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _build_tiktoken_encoder(config: dict, content: bytes) -> Encoder:
    """Build a ``tiktoken`` encoder, which matches ``tokenizers`` output and is about 7x as fast."""
    import tiktoken

    model = config["model"]
    char_to_byte = str.maketrans(byte_alphabet())
    special_ids = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }
    ranks = {
        token.translate(char_to_byte).encode("latin-1"): model["vocab"][token]
        for token in [*byte_alphabet(), *_merged_tokens(model)]
    }
    encoding = tiktoken.Encoding(
        "vocabulary",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_ids,
    )
    get_fallback_encoder = cache(lambda: _build_tokenizers_encoder(content))

    def encode_text(text: str) -> Sequence[int]:
        try:
            return encoding.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive whitespace characters.
            return get_fallback_encoder()(text)

    return encode_text
