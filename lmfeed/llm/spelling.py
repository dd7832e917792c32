"""Encode texts with two vocabularies, keeping only encodings that round-trip byte for byte.

In common vocabularies, no token spans a word and the following space. Texts are therefore split
into chunks at those boundaries, and each worker tokenizes only the chunks missing from its cache.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import sentencepiece

from lmfeed.functions.encoding import byte_alphabet, load_encoder
from lmfeed.llm.arrays import unflatten_bytes, flatten_bytes, iter_utf8_bytes
from lmfeed.llm.chunk_memory import ChunkCache
from lmfeed.vocabulary import is_json_vocabulary

# SentencePiece slows down on long strings.
_CHUNKS_PER_STRING = 256
_ID_LISTS = pa.list_(pa.int32())
# Mask of the byte values that can end a UTF-8 whitespace character.
_MAY_END_SPACE = np.isin(
    np.arange(256), [chr(cp).encode()[-1] for cp in range(0x3001) if chr(cp).isspace()]
)


class ByteTokenizer:
    """Worker-side tokenizer that encodes space-prefixed text and maps token ids to their bytes."""

    def __init__(self, content: bytes) -> None:
        if is_json_vocabulary(content):
            config = json.loads(content) | {"added_tokens": []}
            self._encode = load_encoder(json.dumps(config).encode())
            id_to_token = {id: token for token, id in config["model"]["vocab"].items()}
            token_bytes = [
                bytes(
                    byte_alphabet().get(character, 0)
                    for character in id_to_token.get(id, "")
                )
                for id in range(max(id_to_token) + 1)
            ]
            is_splittable = (config["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        else:
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            # SentencePiece adds the leading space itself, except for an empty string.
            space_ids = model.encode("a ")[len(model.encode("a")) :]
            is_splittable = True
            self._encode = lambda text: (
                space_ids if text == " " else model.encode(text[1:])
            )
            pieces = enumerate(map(model.id_to_piece, range(model.vocab_size())))
            token_bytes = [
                (
                    bytes.fromhex(piece[3:5])
                    if model.is_byte(id)
                    else piece.replace("▁", " ").encode()
                )
                for id, piece in pieces
            ]
        self._entries = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array(list(map(len, token_bytes)))
        self.stops_at_spaces = is_splittable and not len(
            _word_ends(b"\n".join(token_bytes))
        )

    def spell(self, chunks: Sequence[bytes]) -> pa.ListArray:
        """Return each chunk's token ids, or null if they do not decode to the chunk's bytes.

        Chunks are concatenated and encoded together. The batch is recursively halved if that would
        merge adjacent whitespace or the encoding is lossy.
        """
        joined = b"".join(chunks)
        ends = np.cumsum([0, *map(len, chunks)])
        boundary_bytes = np.frombuffer(joined, np.uint8)[ends[1:-1] - 1]
        if len(chunks) == 1 or (
            self.stops_at_spaces and not _MAY_END_SPACE[boundary_bytes].any()
        ):
            ids = np.asarray(self._encode(joined.decode(errors="replace")), np.int32)
            if flatten_bytes(self._entries.take(ids))[0].tobytes() == joined:
                offsets = np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right")
                return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        if (mid := len(chunks) // 2) == 0:
            return pa.nulls(1, _ID_LISTS)
        return pa.concat_arrays([self.spell(chunks[:mid]), self.spell(chunks[mid:])])


def encode_with_both(
    texts: pa.Array, sides: tuple[ByteTokenizer, ByteTokenizer]
) -> pa.StructArray:
    """Encode each text, prefixed with a space, into token id lists ``a`` and ``b``.

    Both lists are empty if the text is empty or either encoding is lossy.
    """
    data, offsets = flatten_bytes(
        pa.array([t and b" " + t for t in iter_utf8_bytes(texts)], pa.large_binary())
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    if all(tokenizer.stops_at_spaces for tokenizer in sides):
        is_boundary[_word_ends(data)] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    ids_by_chunk = _memory(sides).recall(unflatten_bytes(data, boundaries)).flatten()
    text_starts = np.searchsorted(boundaries, offsets)
    if any(ids.null_count for ids in ids_by_chunk):
        cum_nulls = np.cumsum(
            np.append(0, np.logical_or(*(ids.is_null() for ids in ids_by_chunk)))
        )
        is_lossless = np.diff(cum_nulls[text_starts]) == 0
        chunk_counts = np.diff(text_starts)
        ids_by_chunk = [
            ids.filter(np.repeat(is_lossless, chunk_counts)) for ids in ids_by_chunk
        ]
        text_starts = np.cumsum(np.append(0, chunk_counts * is_lossless))
    ids_by_text = [
        pa.ListArray.from_arrays(ids.offsets.take(text_starts), ids.values)
        for ids in ids_by_chunk
    ]
    return pa.StructArray.from_arrays(ids_by_text, ["a", "b"])


def _word_ends(content: bytes | np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that are guaranteed to follow a non-whitespace character."""
    data = np.frombuffer(content, np.uint8)
    prev_offsets = np.flatnonzero(data[1:] == ord(" "))
    return prev_offsets[~_MAY_END_SPACE[data[prev_offsets]]] + 1


@lru_cache(maxsize=1)
def _memory(sides: tuple[ByteTokenizer, ByteTokenizer]) -> ChunkCache:
    def encode_chunks(chunks: Sequence[bytes]) -> pa.Array:
        batches = list(batched(chunks, _CHUNKS_PER_STRING))
        ids = [
            pa.concat_arrays(list(map(tokenizer.spell, batches))) for tokenizer in sides
        ]
        return pa.StructArray.from_arrays(ids, ["a", "b"])

    return ChunkCache(encode_chunks, pa.struct({"a": _ID_LISTS, "b": _ID_LISTS}))
