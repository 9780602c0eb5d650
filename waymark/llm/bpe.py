"""Byte-level BPE tokenisation using tiktoken and a local rank file.

Long texts are first chunked at boundaries that no match of the split pattern can cross. The token ids are therefore
identical to those of the full text, while tiktoken's regex engine and merge loop only process short inputs.
"""

import base64
import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from waymark.llm.columns import map_values, sanitize_text

# The pre-tokenisation pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Safe because no SPLIT_PATTERN match contains whitespace after non-whitespace, and that pattern has no lookbehind.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\n\r]")


@dataclass(frozen=True)
class BytePairTokenizer:
    """Column functions for BPE encoding and decoding. Special-token strings are treated as ordinary text."""

    ranks: Broadcast
    chunk_chars: int = 8192

    @classmethod
    def load(
        cls, spark: SparkSession, file_name: str, directory: str | None = None
    ) -> "BytePairTokenizer":
        """Broadcast a rank file from a local directory (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        return cls(spark.sparkContext.broadcast(read_ranks(file_name, directory)))

    def encode(self, text_col: str) -> Column:
        """Encode a text column as token ids. Null or empty text yields an empty array."""
        return map_values(
            sanitize_text(text_col), lambda: self._codec().encode, "array<int>"
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to raw bytes, which may end mid-character. Null yields null; an unknown id raises."""
        return map_values(token_ids, lambda: self._codec().decode, "binary")

    def round_trip(self, text_col: str) -> Column:
        """Encode and decode a text column in one pass, returning a struct of ``token_ids`` and ``decoded`` bytes."""
        return map_values(
            sanitize_text(text_col),
            lambda: self._codec().round_trip,
            "token_ids array<int>, decoded binary",
        )

    def _codec(self) -> "_Codec":
        return _Codec(self.ranks.value, self.chunk_chars)


def read_ranks(file_name: str, directory: str | None = None) -> dict[bytes, int]:
    """Read the merge ranks from a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), "rb"
    ) as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in rank_file if line.strip())
        }


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into chunks, each ending at the first safe boundary after ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    def __init__(self, ranks: dict[bytes, int], chunk_chars: int):
        self._ranks = ranks
        self._chunk_chars = chunk_chars
        self._encoding = tiktoken.Encoding(
            "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        ids, max_chars = [], 2 * self._chunk_chars
        for chunk in split_at_safe_boundaries(text, self._chunk_chars):
            # An oversized chunk has a long run without whitespace, so split it into SPLIT_PATTERN matches instead.
            for piece in (
                [chunk]
                if len(chunk) <= max_chars
                else regex.findall(SPLIT_PATTERN, chunk)
            ):
                ids += (
                    self._encoding.encode_ordinary(piece)
                    if len(piece) <= max_chars
                    else self._merge(piece.encode())
                )
        return ids

    def decode(self, ids: list[int] | None) -> bytes | None:
        return None if ids is None else self._encoding.decode_bytes(ids)

    def round_trip(self, text: str) -> tuple[list[int], bytes]:
        ids = self.encode(text)
        return ids, self.decode(ids)

    def _merge(self, piece: bytes) -> list[int]:
        """Encode a single oversized match, on which tiktoken would take quadratic time or overflow its stack.

        Uses a heap to apply the same merges as tiktoken: lowest rank first, with ties going to the leftmost pair.
        """
        size = len(piece)
        token_end = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_candidate(mid: int) -> None:
            if (
                0 < mid < size
                and (rank := self._ranks.get(piece[prev_start[mid] : token_end[mid]]))
                is not None
            ):
                heapq.heappush(merge_heap, (rank, prev_start[mid], mid, token_end[mid]))

        for mid in range(size):
            push_candidate(mid)
        while merge_heap:
            _, start, mid, end = heapq.heappop(merge_heap)
            if token_end[start] == mid and token_end[mid] == end:
                token_end[start], token_end[mid], prev_start[end] = end, 0, start
                push_candidate(start)
                push_candidate(end)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_end) if end
        ]
