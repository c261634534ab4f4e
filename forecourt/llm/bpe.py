"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
bytes. Each byte prefix therefore has one valid last token: the one compatible with the last token of
the prefix preceding it. The prefix table stores these tokens, one per byte. Appending text never changes
existing entries, and backtracking through the table recovers the encoding. Runtime is linear in text length.

The column functions need no shuffle and are unaffected by other columns or duplicate rows. Null strings
and null arrays are treated as empty. Pieces produced by pre-tokenization can be of any length.
"""

import base64
import math
import os
from array import array
from collections.abc import Callable, Hashable, Mapping, Sequence
from itertools import accumulate
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.workers import batch_udf, sanitize_text

# Pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, in code point order. tiktoken treats them as symbols when splitting.
_RECENT_UNICODE_PATTERN = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

# Maximum entries in each per-worker cache (piece encodings, token pair validity), and maximum cached piece length.
_REMEMBERED, _SHORT_PIECE = 600_000, 64


class _BoundedCache(dict):
    """Memoization cache that evicts the newest half of its entries when full, since frequent keys appear early."""

    def __init__(self, compute: Callable, should_cache: Callable = bool) -> None:
        self.compute = compute
        self.is_worth_keeping = should_cache

    def __missing__(self, key: Hashable) -> object:
        result = self.compute(key)
        if len(self) >= _REMEMBERED:
            for _ in range(_REMEMBERED // 2):
                self.popitem()
        if self.is_worth_keeping(key):
            self[key] = result
        return result


class Vocabulary:
    """BPE vocabulary of all single bytes plus merges of two lower-ranked tokens. A token's rank is its ID."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if sum(len(token) == 1 for token in ranks) != 256:
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self._finder.make_automaton()

        # Recover each token's merge pair by encoding it with only lower-ranked tokens.
        self._parts: dict[int, tuple[int, ...]] = {}
        self._merges: dict[tuple[int, ...], int] = {}
        self._valid_pairs = _BoundedCache(self._may_follow)
        for rank, token in sorted(self.tokens.items()):
            if len(token) > 1:
                parts = tuple(self.spell(self.extend([], token, below=rank)))
                if len(parts) != 2:
                    raise ValueError(
                        f"Token {rank} is not a merge of two tokens of lower rank"
                    )
                self._parts[rank], self._merges[parts] = parts, rank
                self._valid_pairs.clear()

    def _may_follow(self, packed_pair: int) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        parts, merges = self._parts, self._merges
        left = packed_pair >> 32
        right = packed_pair & 0xFFFFFFFF
        rank_limit = math.inf
        while merges.get((left, right), rank_limit) >= rank_limit:
            if left in parts and (left > right or right not in parts):
                rank_limit, left = left, parts[left][1]
            elif right in parts:
                # Ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False

    def extend(self, table: list[int], piece: bytes, below: int = 1 << 31) -> list[int]:
        """Extend a partial prefix table in place to cover `piece`, using only merges with rank less than `below`."""
        valid_pairs = self._valid_pairs
        next_pos = len(table)
        for end_pos, (token, length) in self._finder.iter(piece.decode("latin-1")):
            if end_pos == next_pos and (token < below or length == 1):
                if (
                    length > end_pos
                    or valid_pairs[table[end_pos - length] << 32 | token]
                ):
                    table.append(token)
                    next_pos += 1
        return table

    def spell(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a prefix table to recover token IDs. Tables of consecutive pieces can be concatenated."""
        ids, end = [], len(table)
        while end > 0:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]


def _is_short(piece: str) -> bool:
    return len(piece) <= _SHORT_PIECE


def _pack_ids(ids: Sequence[int]) -> bytes:
    return array("i", ids).tobytes()


def _unpack_id_lists(packed: Sequence[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
    )


class _Codec:
    """Pre-tokenizes and encodes batches of text, and decodes batches of token IDs."""

    def __init__(self, vocabulary: Vocabulary, pattern: str) -> None:
        self.vocabulary = vocabulary
        self.pattern = regex.compile(pattern)
        self._known = _BoundedCache(self._piece_ids, _is_short)
        self._tokens = pa.array(
            map(vocabulary.tokens.get, range(max(vocabulary.tokens) + 2)), pa.binary()
        )

    def _piece_ids(self, piece: str) -> bytes:
        return _pack_ids(
            self.vocabulary.spell(self.vocabulary.extend([], piece.encode()))
        )

    def _split(self, text: str, may_contain_recent_unicode: bool = True) -> list[str]:
        if may_contain_recent_unicode:
            matches = self.pattern.finditer(
                regex.sub(_RECENT_UNICODE_PATTERN, "\ufffd", text)
            )
            return [text[match.start() : match.end()] for match in matches]
        # By default, the regex module releases and reacquires the GIL on every match.
        return self.pattern.findall(text, concurrent=False)

    def encode(self, texts: pa.Array) -> pa.Array:
        piece_lists = map(
            self._split,
            texts.to_pylist(),
            pc.match_substring_regex(texts, _RECENT_UNICODE_PATTERN).to_pylist(),
        )
        return _unpack_id_lists(
            [b"".join(map(self._known.__getitem__, pieces)) for pieces in piece_lists]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        token_bytes = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")

    def _pieces(self, text: str) -> dict[int, bytes]:
        pieces = [piece.encode() for piece in self._split(text)]
        return dict(zip(accumulate(map(len, pieces), initial=0), pieces, strict=False))

    def table(self, text: str, old_table: Sequence[int]) -> list[int]:
        """Build the prefix table for `text`, recomputing only the entries from each edit to the end of its piece."""
        old_pieces = self._pieces(
            bytes(self.vocabulary.tokens[token][-1] for token in old_table).decode()
        )
        old_starts = {piece: start for start, piece in old_pieces.items()}
        table: list[int] = []
        for start, piece in self._pieces(text).items():
            old_start = old_starts.get(piece, start)
            common_prefix_len = len(
                os.path.commonprefix([piece, old_pieces.get(old_start, b"")])
            )
            table += self.vocabulary.extend(
                list(old_table[old_start : old_start + common_prefix_len]), piece
            )
        return table


class Tokenizer:
    """BPE column functions for one vocabulary, which is broadcast once. Special tokens are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        """`pattern` must match every character and have no capturing groups. Each match is encoded independently."""
        self._codec = spark.sparkContext.broadcast(_Codec(Vocabulary(ranks), pattern))

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a tokenizer from a local file with one base64-encoded token and its rank per line."""
        return cls(spark, read_ranks(path), pattern)

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token IDs."""
        codec = self._codec
        return batch_udf(
            lambda texts: codec.value.encode(texts), "array<int>", sanitize_text(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes, returning null if any ID is null or unknown."""
        codec = self._codec
        return batch_udf(lambda id_lists: codec.value.decode(id_lists), "binary", ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of token `ids` and their `decoded` bytes, using one Python worker per task instead of two."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["ids", "decoded"]
            )

        return batch_udf(
            encode_and_decode,
            "struct<ids:array<int>,decoded:binary>",
            sanitize_text(text),
        )

    def prefix_table(self, text: Column, old_table: Column | None = None) -> Column:
        """Return the prefix table: for each byte, the last token in the encoding of its piece up to that byte.

        Persist the table for text that will change. Passing it as `old_table` after an append or edit
        avoids recomputing unchanged entries and gives the same result as a full recomputation.
        """
        codec = self._codec

        def build_tables(texts: pa.Array, old_tables: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), old_tables, strict=True)
            return _unpack_id_lists(
                [
                    _pack_ids(codec.value.table(text, old.as_py() or []))
                    for text, old in rows
                ]
            )

        return batch_udf(
            build_tables,
            "array<int>",
            sanitize_text(text),
            F.lit(old_table).cast("array<int>"),
        )

    def spell(self, table: Column) -> Column:
        """Recover the token IDs from a prefix table."""
        codec = self._codec

        def backtrack_tables(tables: pa.Array) -> pa.Array:
            return _unpack_id_lists(
                [
                    _pack_ids(codec.value.vocabulary.spell(row.as_py() or []))
                    for row in tables
                ]
            )

        return batch_udf(backtrack_tables, "array<int>", table)


def read_ranks(path: str) -> dict[bytes, int]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}
