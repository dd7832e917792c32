"""Read and write a saved model's tokenizer: its vocabulary and config files."""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import SparkSession

from lmfeed.sources import files
from lmfeed.sources.store import Table
from lmfeed.vocabulary import (
    TOKENS_FILE,
    Vocabulary,
    VocabularyFile,
    read_vocabulary_file,
)

# If both files define a token, the second takes precedence.
SETTINGS_FILES = ("tokenizer_config.json", "special_tokens_map.json")
# Standard vocabulary file names, in order of preference. Any other *.model file is a fallback.
VOCABULARY_FILES = ("tokenizer.json", "tokenizer.model", TOKENS_FILE)
# The model config, which supplies the ids of tokens that the tokenizer config does not define.
MODEL_FILE = "config.json"
# Maps each special token's config key to its ``Vocabulary`` field.
TOKEN_FIELDS = {"bos_token": "start_id", "eos_token": "end_id", "pad_token": "pad_id"}


def read_model_folder(spark: SparkSession, folder: str, **overrides) -> Vocabulary:
    """Load the vocabulary, special tokens and padding side from a model folder or saved feed.

    ``add_bos_token`` controls whether examples start with the BOS token. If unset, it defaults to
    true for SentencePiece models, while JSON tokenizers use their own setting. ``overrides``
    replace loaded fields. Raises ``ValueError`` if the folder has no vocabulary, or defines
    neither a pad nor an EOS token.
    """
    version = Table(spark, folder).current()
    folder = files.qualify_path(spark, version.folder if version else folder)
    file_names = files.names(spark, folder)
    tokenizer_config = {}

    def read_config(name: str) -> dict:
        path = files.join(folder, name)
        return json.loads(files.read_bytes(spark, path)) if name in file_names else {}

    for name in SETTINGS_FILES:
        tokenizer_config |= read_config(name)
    configured_name = posixpath.basename(tokenizer_config.get("tokenizer_file") or "")
    candidates = [
        name for name in (configured_name, *VOCABULARY_FILES) if name in file_names
    ]
    candidates += [name for name in file_names if name.endswith(".model")]
    if not candidates:
        raise ValueError(
            f"{folder} holds no vocabulary, such as {' or '.join(VOCABULARY_FILES)}"
        )

    path = files.join(folder, candidates[0])
    vocab_file = VocabularyFile.parse(read_vocabulary_file(spark, path))
    fields = dict(vocab_file.fields)
    model_config = read_config(MODEL_FILE)
    for key, field in TOKEN_FIELDS.items():
        if key in tokenizer_config:
            fields[field] = _token_id(vocab_file, tokenizer_config[key])
        elif model_config.get(f"{key}_id") is not None or field == "end_id":
            fields[field] = _parse_configured_id(
                vocab_file, model_config.get(f"{key}_id")
            )
    if not tokenizer_config.get(
        "add_bos_token", vocab_file.fields.get("start_id", True) is not None
    ):
        fields["start_id"] = None
    for key, field in (
        ("add_eos_token", "append_end"),
        ("padding_side", "padding_side"),
    ):
        if tokenizer_config.get(key) is not None:
            fields[field] = tokenizer_config[key]
    return Vocabulary(path, **fields | overrides)


def serialize_model_folder(
    spark: SparkSession, vocabulary: Vocabulary
) -> dict[str, bytes]:
    """Serialize a vocabulary to files, keyed by name, that ``read_model_folder`` can load back."""
    content = vocabulary.read(spark)
    name = posixpath.basename(vocabulary.path)
    name = VOCABULARY_FILES[0] if name == TOKENS_FILE else name
    vocab_file = VocabularyFile.parse(content)
    options = vocabulary.options()
    special_tokens = {
        key: None if options[field] is None else vocab_file.token_of(options[field])
        for key, field in TOKEN_FIELDS.items()
    }
    tokenizer_config = special_tokens | {
        "tokenizer_file": name,
        "add_bos_token": vocabulary.start_id is not None,
        "add_eos_token": vocabulary.append_end,
        "padding_side": vocabulary.padding_side,
    }
    configs = tokenizer_config, {
        key: token for key, token in special_tokens.items() if token
    }
    serialized_configs = (json.dumps(config, indent=2).encode() for config in configs)
    return {name: content, **dict(zip(SETTINGS_FILES, serialized_configs))}


def _token_id(vocab_file: VocabularyFile, token: str | dict | None) -> int | None:
    token = token["content"] if isinstance(token, dict) else token
    if token and vocab_file.id_of(token) is None:
        raise ValueError(f"the vocabulary has no token {token!r}")
    return vocab_file.id_of(token) if token else None


def _parse_configured_id(
    vocab_file: VocabularyFile, value: int | list[int] | None
) -> int | None:
    """Parse a token id, using the first element of a list. A negative id means no token."""
    token_id = next(iter(value), None) if isinstance(value, list) else value
    if token_id is not None and token_id >= vocab_file.fields["size"]:
        raise ValueError(f"the vocabulary has no id {token_id}")
    return None if token_id is None or token_id < 0 else token_id
