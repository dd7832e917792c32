"""Batch byte pair encoding using a depth-first traversal of a word trie.

Removing the last token from an encoding gives the encoding of the remaining prefix. Each trie node
therefore only needs the last token of its prefix, which all words in its subtree share. Among the
tokens that are suffixes of a prefix, exactly one forms a stable pair with the last token before it,
meaning that no merge crosses their boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

# Shifts a word's final symbol beyond the alphabet to distinguish it from the same byte elsewhere.
_WORD_END_SHIFT = 0x200
_NO_MERGE = 1 << 62


def trie_branches(words: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Traverse the trie of distinct words depth-first, yielding ``(branch depth, word)`` pairs.

    In sorted order, the branch depth is the length of the prefix shared with the previous word.
    The trie is implicit, so no nodes are stored and there is no depth limit.
    """
    prev_word = ""
    for word in sorted(words):
        depth = 0
        for char, prev_char in zip(word, prev_word):
            if char != prev_char:
                break
            depth += 1
        yield depth, word
        prev_word = word


class TrieEncoder:
    """BPE encoder for words over ``alphabet``, equivalent to applying ``merges`` in order."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        alphabet: Iterable[str],
        end_of_word_suffix: str = "",
    ) -> None:
        self._shift = _WORD_END_SHIFT if end_of_word_suffix else 0
        text_by_id = {}
        for symbol in alphabet:
            text_by_id[ids[symbol]], text_by_id[ids[symbol + end_of_word_suffix]] = (
                symbol,
                self._ended(symbol),
            )
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._origins = dict.fromkeys(text_by_id, (-1, None, None))
        for (left, right), rank in self._ranks.items():
            token = ids["".join(merges[rank])]
            if token in self._origins or not self._origins.keys() >= {left, right}:
                raise ValueError(
                    "every merge must make a new token out of earlier ones"
                )
            self._origins[token] = rank, left, right
            # Skip unreachable tokens: if a token's own text does not encode to it, no text does.
            if (
                left in text_by_id
                and right in text_by_id
                and self._stays_apart(left, right, rank)
            ):
                text_by_id[token] = text_by_id[left] + text_by_id[right]
        self._endings = _build_suffix_token_index(text_by_id)
        self._is_stable = lru_cache(maxsize=1 << 17)(self._stays_apart)

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word with its token ids. Words must not be empty."""
        suffix_index = self._endings
        is_stable = self._is_stable
        original_words = {self._ended(word): word for word in words}
        # Each node on the path holds its last token, that token's start depth, and the minimum
        # depth at which a partially matched token can start.
        path = [(None, 0, 0)]
        for branch_depth, word in trie_branches(original_words):
            del path[branch_depth + 1 :]
            match_start = path[branch_depth][2]
            for depth in range(branch_depth + 1, len(word) + 1):
                while (candidates := suffix_index.get(word[match_start:depth])) is None:
                    match_start += 1
                for token, length in candidates:
                    if length == depth or is_stable(path[depth - length][0], token):
                        break
                path.append((token, depth - length, match_start))
            ids, depth = [], len(word)
            while depth:
                token, depth, _ = path[depth]
                ids.append(token)
            yield original_words[word], ids[::-1]

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._shift)

    def _stays_apart(self, left: int, right: int, rank_limit: int = _NO_MERGE) -> bool:
        """Return whether no merge ranked before ``rank_limit`` crosses the two tokens' boundary.

        Undoes the merges that built the tokens, latest first. Each pair spanning the boundary must
        have been consumed by another merge before its own rank. Ties go to the leftmost merge.
        """
        while self._ranks.get((left, right), _NO_MERGE) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False


def _build_suffix_token_index(
    text_by_id: Mapping[int, str],
) -> dict[str, tuple[tuple[int, int], ...]]:
    """Map each token prefix to the ``(id, length)`` of every token it ends with, longest first."""
    tokens = {text: (token, len(text)) for token, text in text_by_id.items()}
    prefixes = {text[:end] for text in tokens for end in range(1, len(text) + 1)}
    return {
        prefix: tuple(
            tokens[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in tokens
        )
        for prefix in prefixes
    }
