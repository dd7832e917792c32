"""Encode documents with a byte-level BPE vocabulary by walking a trie of words, and decode them.

Each task gathers the distinct words of a batch, encodes those that it has not met yet in one walk,
and lays the ids out again for every occurrence. Nothing is shuffled. The vocabulary's own
normalizer and splitter cut the words, so that Unicode is read exactly as its model expects.
"""

from __future__ import annotations

import json
import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.encoding import byte_alphabet, broadcast_encoder
from lmfeed.llm.arrays import (
    unflatten_bytes,
    join_entries,
    iter_utf8_bytes,
    whole_text_slices,
)
from lmfeed.llm.bpe_trie import TrieEncoder
from lmfeed.llm.chunk_memory import ChunkCache
from lmfeed.llm.tasks import prepare_tasks
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.vocabulary import Vocabulary, is_json_vocabulary

# Tokenizer steps and patterns that guarantee a word boundary wherever a letter is followed by ASCII
# punctuation, a digit or whitespace, or where such punctuation or digit is followed by whitespace.
_LOCAL_STEPS = {"NFC", "Lowercase", "ByteLevel"}
_LOCAL_PATTERNS = {
    "Replace": r"\s+",
    "Split": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}
_OTHER, _SPACE, _SIGN, _LETTER = range(4)
_ID_LISTS = pa.list_(pa.int32())


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``: the full text encoded as ``tokenizers`` would, with no tokens inserted.

    Special token strings in the text map to their ids. Null text produces an empty list. All rows
    are kept, including duplicates. Other columns pass through, but an existing ``token_ids`` is
    replaced. Raises ``ValueError`` if the vocabulary is not plain byte-level BPE.
    """
    get_codec = _broadcast_codec(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return get_codec().encode(texts)

    # Mark the UDF nondeterministic so Spark does not rerun it for each downstream use of the ids.
    return repartition_if_needed(docs).withColumn(
        "token_ids", encode.asNondeterministic()("text")
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``: ``token_ids`` decoded as ``tokenizers`` would, including special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, and a null list is treated as empty. All rows are kept, and an existing ``decoded``
    column is replaced.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return encoded.withColumn("decoded", decode("token_ids"))


def _broadcast_codec(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Codec]:
    content = vocabulary.read(spark)
    if not (is_json_vocabulary(content) and _is_supported(json.loads(content))):
        raise ValueError(f"{vocabulary.path} is not a plain byte-level BPE vocabulary")
    prepare_tasks(spark)
    return broadcast_encoder(spark, content, Codec)


def _steps(config: dict) -> Iterator[dict]:
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := config.get(stage):
            yield from step.get(sequence_key, [step])


def _is_supported(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(config["normalizer"]),
    ]
    return (
        model.get("type") == "BPE"
        and any(step["type"] == "ByteLevel" for step in _steps(config))
        and byte_alphabet().keys() <= model["vocab"].keys()
        and (config["decoder"] or {}).get("type") in (None, "ByteLevel")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(token[flag] for token in added_tokens for flag in flags)
    )


def _is_local(step: dict) -> bool:
    if pattern := _LOCAL_PATTERNS.get(step["type"]):
        drops_space = step.get("invert") and step["behavior"] == "Removed"
        return step["pattern"] == {"Regex": pattern} and (
            drops_space or step.get("content") == " "
        )
    return step["type"] in _LOCAL_STEPS and not step.get("add_prefix_space")


def _cuts_words(config: dict) -> bool:
    steps = list(_steps(config))
    has_split_step = any(
        step["type"] == "Split" or step.get("use_regex") for step in steps
    )
    return has_split_step and all(map(_is_local, steps))


class Codec:
    """Per-worker encoder and decoder built from the contents of a ``tokenizers`` JSON file."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        config = json.loads(content)
        stub_config = config | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(stub_config | {"added_tokens": []})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._find_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cuts_words = _cuts_words(config)
        self._memory = ChunkCache(self._encode_chunks, _ID_LISTS)
        self._joins_bytes = config["decoder"] is not None
        tokens = {
            id: token
            for token, id in (config["model"]["vocab"] | self._special).items()
        }
        ordered = map(tokens.get, range(max(tokens) + 1))
        self._entries = pa.array(
            [token and self._entry(token) for token in ordered], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, counts = zip(*map(self._cut, whole_text_slices(texts)))
        ids = self._memory.recall(pa.concat_arrays(chunks))
        chunk_offsets = np.cumsum(np.concatenate([[0], *counts]))
        return pa.ListArray.from_arrays(ids.offsets.take(chunk_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._entries))
        )
        known = (
            self._entries.is_valid()
            .take(pc.if_else(in_range, flat_ids, None))
            .fill_null(False)
        )
        offsets = np.cumsum(np.append(0, ids.value_lengths().fill_null(0)))
        if known.false_count:
            flat_ids = flat_ids.filter(known)
            offsets = np.cumsum(np.append(0, known))[offsets]
        joined = join_entries(
            self._entries, flat_ids, offsets, b"" if self._joins_bytes else b" "
        )
        return pa.array(
            (text.decode(errors="replace") for text in iter_utf8_bytes(joined)),
            pa.string(),
        )

    def _entry(self, token: str) -> bytes:
        alphabet = byte_alphabet()
        if self._joins_bytes and all(char in alphabet for char in token):
            return bytes(map(alphabet.get, token))
        return token.encode()

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable chunks, and return the chunk count per text.

        Most chunks are a single word with its leading space, which keeps the cache hit rate high.
        """
        decoded = [text.decode(errors="replace") for text in iter_utf8_bytes(texts)]
        joined = "".join(decoded)
        starts = np.cumsum([0, *map(len, decoded)])
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self._cuts_words:
            code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
            kinds = _character_kinds().take(code_points, mode="clip")
            is_boundary[1:-1] = (kinds[:-1] > kinds[1:]) & (kinds[1:] != _OTHER)
        for start, text in (
            zip(starts, decoded) if self._specials.search(joined) else []
        ):
            for match in self._specials.finditer(text):
                is_boundary[start + match.start() + 1 : start + match.end()] = False
        is_boundary[starts] = True
        data = np.frombuffer(joined.encode() + b" ", np.uint8)
        splits = np.flatnonzero(is_boundary)
        char_starts = np.flatnonzero(data >> 6 != 0b10)
        return unflatten_bytes(data, char_starts[splits]), np.diff(
            np.searchsorted(splits, starts)
        )

    def _encode_chunks(self, chunks: Sequence[bytes]) -> pa.ListArray:
        """Encode the chunks with a single trie traversal over their distinct words."""
        pretokenized = [self._split(chunk.decode()) for chunk in chunks]
        words = {
            item for items in pretokenized for item in items if isinstance(item, str)
        }
        ids_by_item = dict(self._trie.encode(words)) | {
            id: [id] for id in self._special.values()
        }
        encoded = [
            [id for item in items for id in ids_by_item[item]] for items in pretokenized
        ]
        return pa.array(encoded, _ID_LISTS)

    def _split(self, chunk: str) -> list[str | int]:
        """Pre-tokenize a chunk into words, replacing each special token with its id."""
        letters, keeps_space, symbols = self._plain_words
        if chunk[0] == " " and len(chunk) > 1 and letters.issuperset(chunk[1:]):
            return [
                chunk[not keeps_space :].encode().decode("latin-1").translate(symbols)
            ]
        items = []
        for i, part in enumerate(self._specials.split(chunk)):
            if i % 2:
                items.append(self._special[part])
            elif part := self._normalize(part):
                items += [word for word, _ in self._find_words(part)]
        return items

    @cached_property
    def _plain_words(self) -> tuple[frozenset[str], bool, list[str]]:
        """Lookup data for the fast path that skips ``tokenizers`` for a space followed by letters.

        Holds the letters that normalization leaves unchanged, whether the leading space stays part
        of the word, and the symbol for each byte.
        """
        letters = map(chr, np.flatnonzero(_character_kinds()[:0x1000] == _LETTER))
        is_safe = self._cuts_words and all(
            re.search(r"[^\w ]", token) for token in self._special
        )
        stable_letters = frozenset(
            c for c in letters if is_safe and self._normalize(c) == c
        )
        spaced, unspaced = (self._find_words(word)[0][0] for word in (" a", "a"))
        return (
            stable_letters,
            spaced != unspaced,
            sorted(byte_alphabet(), key=byte_alphabet().get),
        )

    @cached_property
    def _trie(self) -> TrieEncoder:
        """The trie encoder, built lazily because decode-only workers do not need the merges."""
        model = json.loads(self._content)["model"]
        merges = [
            pair.split() if isinstance(pair, str) else pair for pair in model["merges"]
        ]
        end_of_word_suffix = model.get("end_of_word_suffix") or ""
        return TrieEncoder(model["vocab"], merges, byte_alphabet(), end_of_word_suffix)


@cache
def _character_kinds() -> np.ndarray:
    """Build a lookup table of the character class of each code point up to U+FFFF."""
    kinds = np.full(1 << 16, _OTHER, np.uint8)
    kinds[list(string.whitespace.encode())] = _SPACE
    kinds[list((string.punctuation + string.digits).encode())] = _SIGN
    kinds[[_is_stable_letter(chr(code_point)) for code_point in range(len(kinds))]] = (
        _LETTER
    )
    return kinds


def _is_stable_letter(char: str) -> bool:
    """Return whether ``char`` is a letter across Unicode versions and after normalization."""
    is_legacy_letter = unicodedata.ucd_3_2_0.category(char).startswith("L")
    return is_legacy_letter and unicodedata.normalize("NFC", char).lower().isalpha()
