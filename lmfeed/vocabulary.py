"""Load tokenizer vocabularies, along with their models' special tokens and padding side."""

from __future__ import annotations

import hashlib
import json
import os
import posixpath
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import lru_cache

from pyspark.sql import SparkSession

from lmfeed.sources import files

# Vocabularies are broadcast, so larger files are rejected. Typical files are a few megabytes.
MAX_FILE_BYTES = 128 << 20
END_TOKEN = "<|endoftext|>"
# Older models store a byte-level BPE vocabulary in these files; the last one is optional.
TOKENS_FILE = "vocab.json"
MERGES_FILE = "merges.txt"
ADDED_TOKENS_FILE = "added_tokens.json"

# Maps each vocabulary name to its file name, vocabulary size and end token id.
INSTALLED_VOCABULARIES = {
    "byte_bpe_50k": ("byte_bpe_50k.json", 50257, 50256),
    "word_bpe_49k": ("word_bpe_49k.json", 49408, 49407),
    "piece_bpe_32k": ("piece_bpe_32k.model", 32000, 2),
}


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration for a base model.

    ``path`` is a ``tokenizers`` JSON file, a SentencePiece model or a ``TOKENS_FILE`` next to its
    merges file, on any file system that Spark can read.
    """

    path: str
    size: int  # token ids range from 0 to size - 1
    end_id: int | None
    pad_id: int | None = None
    start_id: int | None = None  # if set, prepended to every example
    append_end: bool = False  # whether to append the end token to every example
    padding_side: str = "right"

    def __post_init__(self) -> None:
        if self.padding_side not in ("left", "right"):
            raise ValueError(
                f"padding_side must be 'left' or 'right', not {self.padding_side!r}"
            )
        if self.end_id is None and (self.pad_id is None or self.append_end):
            raise ValueError(
                f"{self.path} has no end token to pad or close examples with"
            )

    @classmethod
    def named(cls, name: str = "byte_bpe_50k", **options) -> Vocabulary:
        """Look up ``name`` in ``INSTALLED_VOCABULARIES``; ``options`` set the remaining fields."""
        if name not in INSTALLED_VOCABULARIES:
            raise ValueError(
                f"unknown vocabulary {name!r}; choose from {sorted(INSTALLED_VOCABULARIES)}"
            )
        file_name, size, end_id = INSTALLED_VOCABULARIES[name]
        return cls(installed_path(file_name), size, end_id, **options)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, end_token: str = END_TOKEN, **options
    ) -> Vocabulary:
        """Load the size, special tokens and padding from a file; ``options`` override fields.

        A SentencePiece model defines its own end token. JSON files use ``end_token``.
        """
        path = files.qualify_path(spark, path)
        fields = (
            VocabularyFile.parse(read_vocabulary_file(spark, path), end_token).fields
            | options
        )
        if fields["end_id"] is None:
            raise ValueError(f"{path} has no end token {end_token!r}")
        return cls(path, **fields)

    @property
    def fill_id(self) -> int:
        """The token id used for padding: ``pad_id``, falling back to ``end_id``."""
        return self.end_id if self.pad_id is None else self.pad_id

    def read(self, spark: SparkSession) -> bytes:
        """Read the vocabulary file as bytes."""
        return read_vocabulary_file(spark, self.path)

    def options(self) -> dict:
        """Return all fields except ``path``."""
        return {name: value for name, value in asdict(self).items() if name != "path"}

    def identity(self, spark: SparkSession) -> dict:
        """Return the content hash and options that determine token ids, excluding the path."""
        return {
            "sha256": hashlib.sha256(self.read(spark)).hexdigest(),
            **self.options(),
        }


def is_json_vocabulary(content: bytes) -> bool:
    """Return whether ``content`` is a ``tokenizers`` JSON file rather than a SentencePiece model."""
    return content.lstrip().startswith(b"{")


def installed_path(file_name: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path in ``folder``, by default the local ``$TOKENIZER_DIR``."""
    if folder is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
        folder = f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return files.join(folder, file_name)


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary, converting a ``TOKENS_FILE`` and its merges to ``tokenizers`` JSON."""
    folder, name = posixpath.split(path)
    if name != TOKENS_FILE:
        return _read_small_file(spark, path)
    paths = [path, files.join(folder, MERGES_FILE)]
    if files.exists(spark, added_tokens_path := files.join(folder, ADDED_TOKENS_FILE)):
        paths.append(added_tokens_path)
    return _build_bpe_tokenizer(*(_read_small_file(spark, path) for path in paths))


def _read_small_file(spark: SparkSession, path: str) -> bytes:
    if files.size(spark, path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return files.read_bytes(spark, path)


@lru_cache(maxsize=4)
def _build_bpe_tokenizer(tokens: bytes, merges: bytes, added: bytes = b"{}") -> bytes:
    """A byte-level BPE tokenizer. Its special tokens are those that no byte and no merge spells."""
    import tokenizers

    vocab = json.loads(tokens) | json.loads(added)
    pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    lines = (line for line in merges.decode("utf-8-sig").splitlines() if line.strip())
    merge_pairs = [
        tuple(line.split(" ")) for line in lines if not line.startswith("#version:")
    ]
    bpe_tokens = {*pre_tokenizer.alphabet(), *map("".join, merge_pairs)}
    if not bpe_tokens <= vocab.keys() or any(
        token.endswith("</w>") for token in vocab.keys() - bpe_tokens
    ):
        raise ValueError(
            f"{TOKENS_FILE} and {MERGES_FILE} are no plain byte-level BPE vocabulary"
        )
    tokenizer = tokenizers.Tokenizer(tokenizers.models.BPE(vocab, merge_pairs))
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizer,
        tokenizers.decoders.ByteLevel(),
    )
    tokenizer.add_special_tokens(sorted(vocab.keys() - bpe_tokens, key=vocab.get))
    return tokenizer.to_str().encode()


@dataclass(frozen=True)
class VocabularyFile:
    """A parsed vocabulary file: the ``Vocabulary`` fields it defines, and token/id lookups."""

    fields: dict
    id_of: Callable[[str], int | None]
    token_of: Callable[[int], str]

    @classmethod
    def parse(cls, content: bytes, end_token: str = END_TOKEN) -> VocabularyFile:
        if is_json_vocabulary(content):
            return _parse_json(content, end_token)
        return _parse_sentencepiece(content)


def _parse_json(content: bytes, end_token: str) -> VocabularyFile:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    padding = tokenizer.padding or {}
    tokenizer.no_padding()
    sample = tokenizer.encode(
        "a"
    )  # detect which special tokens are added around the input
    fields = {
        "size": tokenizer.get_vocab_size(),
        "end_id": tokenizer.token_to_id(end_token),
        "pad_id": padding.get("pad_id"),
        "start_id": sample.ids[0] if sample.special_tokens_mask[0] else None,
        "append_end": bool(sample.special_tokens_mask[-1]),
        "padding_side": padding.get("direction", "right"),
    }
    return VocabularyFile(fields, tokenizer.token_to_id, tokenizer.id_to_token)


def _parse_sentencepiece(content: bytes) -> VocabularyFile:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def token_to_id(token: str) -> int | None:
        token_id = model.piece_to_id(token)
        return token_id if model.id_to_piece(token_id) == token else None

    end_id, pad_id = (
        token_id if token_id >= 0 else None
        for token_id in (model.eos_id(), model.pad_id())
    )
    fields = {"size": model.vocab_size(), "end_id": end_id, "pad_id": pad_id}
    return VocabularyFile(fields, token_to_id, model.id_to_piece)
