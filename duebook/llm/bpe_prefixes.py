"""Linear-time byte pair encoding using dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
bytes. Among the tokens that are suffixes of a given prefix, exactly one can therefore follow the
last token of the preceding prefix. Storing that token for every prefix lets any prefix be encoded
by backtracking, and the stored entries remain valid when more bytes are appended.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

BYTE_TOKENS = 256
NO_TOKEN = -1

_PAIR_CACHE_SIZE = 400_000


class Vocabulary:
    """BPE tokens ordered by rank, starting with the single bytes. Lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.tokens = sorted(ranks, key=ranks.get)
        single_bytes = [token for token in self.tokens[:BYTE_TOKENS] if len(token) == 1]
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or len(single_bytes) != BYTE_TOKENS
        ):
            raise ValueError(
                "ranks must count up from 0, starting with the 256 single bytes"
            )
        self.byte_tokens = [ranks[bytes([byte])] for byte in range(BYTE_TOKENS)]

        # Map each token suffix to its own token id, or to NO_TOKEN if it is not a token.
        self.endings = {
            token[i:]: NO_TOKEN for token in ranks for i in range(1, len(token) - 1)
        }
        self.endings.update(ranks)

        self.merges: dict[tuple[int, int], int] = {}
        self.halves = [(NO_TOKEN, NO_TOKEN)] * BYTE_TOKENS
        for token in self.tokens[BYTE_TOKENS:]:
            self._add_merge(token, ranks)

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse order. The pair is invalid if, at any step, the tokens at
        the boundary have a higher-priority merge of their own. Ties go to the leftmost merge.
        """
        rank_limit = len(self.halves)
        while self.merges.get((left, right), rank_limit) >= rank_limit:
            if left < BYTE_TOKENS and right < BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                rank_limit = right + 1
                right = self.halves[right][0]
        return False

    def _add_merge(self, token: bytes, ranks: Mapping[bytes, int]) -> None:
        """Record the pair of tokens that ``token`` encodes to under the earlier merges."""
        rank = ranks[token]
        for split_pos in range(1, len(token)):
            pair = ranks.get(token[:split_pos], rank), ranks.get(
                token[split_pos:], rank
            )
            if max(pair) < rank and self.may_follow(*pair):
                self.merges[pair] = rank
                self.halves.append(pair)
                return
        raise ValueError(f"token {rank} is no merge of two earlier tokens")


class PrefixTable:
    """Incrementally updated table of the last token of every prefix of ``data``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.data = b""
        self._last = [NO_TOKEN]
        self._follows: dict[int, bool] = {}

    def append(self, new_bytes: bytes) -> None:
        """Append ``new_bytes`` to ``data``, at a cost proportional to the number of bytes added."""
        vocabulary = self.vocabulary
        last_tokens = self._last
        pair_cache = self._follows
        suffixes = vocabulary.endings
        vocab_size = len(vocabulary.tokens)
        data = self.data = self.data + new_bytes
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        for end in range(len(last_tokens), len(data) + 1):
            last_token = vocabulary.byte_tokens[data[end - 1]]
            start = end - 2
            while start >= 0 and (token := suffixes.get(data[start:end])):
                if token != NO_TOKEN:
                    pair_key = last_tokens[start] * vocab_size + token
                    if (is_valid := pair_cache.get(pair_key)) is None:
                        is_valid = not start or vocabulary.may_follow(
                            last_tokens[start], token
                        )
                        pair_cache[pair_key] = is_valid
                    if is_valid:
                        last_token = token
                        break
                start -= 1
            last_tokens.append(last_token)

    def rewrite(self, data: bytes) -> None:
        """Replace ``data``, reusing the table entries for the longest common prefix."""
        if data == self.data:
            return
        n_common = min(len(data), len(self.data))
        diff = int.from_bytes(data[:n_common], "big") ^ int.from_bytes(
            self.data[:n_common], "big"
        )
        n_common -= (diff.bit_length() + 7) // 8
        self.data = data[:n_common]
        del self._last[n_common + 1 :]
        self.append(data[n_common:])

    def tokens(self, end: int | None = None) -> list[int]:
        """Return the token ids for the first ``end`` bytes of ``data`` (all bytes by default)."""
        end = len(self.data) if end is None else end
        ids = []
        last_tokens = self._last
        token_bytes = self.vocabulary.tokens
        while end:
            ids.append(last_tokens[end])
            end -= len(token_bytes[last_tokens[end]])
        return ids[::-1]
