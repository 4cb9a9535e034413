"""Byte-level BPE using dynamic programming over prefixes.

Every prefix of a BPE encoding is itself a valid encoding. Each byte prefix of a piece therefore has exactly one valid
last token: among the tokens ending there, the one that BPE would keep separate from the preceding token. A table of
these last tokens encodes every prefix, can be extended as bytes are appended, and stays valid up to the first edit.
"""

from __future__ import annotations

import base64
import math
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from itertools import takewhile
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from menagerie.llm.batches import BoundedCache, map_partitions, sizes_to_offsets
from menagerie.llm.corpus import null_to_empty

# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# All UTF-8 whitespace starts with one of these bytes. A space followed by any other byte always starts a new piece.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Letters and numbers added after Unicode 16. tiktoken treats them as generic symbols when splitting.
_NEWER_UNICODE_PATTERN = re.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F]"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-id mapping from a file with one Base64 token and rank per line. Executors don't need the file."""
    lines = (line.split(b" ") for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], earlier_ids: str | None = None
) -> DataFrame:
    """Tokenize each input row and return its ``doc_id``, ``n_tokens`` and ``token_ids``. No special tokens are used.

    ``earlier_ids`` optionally names a column holding each text's token ids from before an edit or append. The result
    is the same, but only the pieces between the first and last change are re-encoded.

    Null texts and null previous token ids are treated as empty. Document ids pass through unchanged, including nulls
    and duplicates. Extra columns are ignored, and empty input produces empty output.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (dict(ranks), find_last_merges(ranks))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        encoder = PrefixEncoder(*vocab_broadcast.value)
        for batch in batches:
            if earlier_ids:
                previous_ids = (
                    ids.values.to_numpy() for ids in batch["earlier"].fill_null([])
                )
                token_ids = pa.array(
                    map(encoder.encode_edited, batch["text"].to_pylist(), previous_ids)
                )
            else:
                token_ids = encoder.encode(batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": token_ids.value_lengths(),
                "token_ids": token_ids,
            }

    previous_ids_col = (
        (col(earlier_ids) if earlier_ids else lit(None))
        .cast("array<int>")
        .alias("earlier")
    )
    texts = docs.select(
        col("doc_id").cast("bigint"),
        null_to_empty("text").alias("text"),
        previous_ids_col,
    )
    return map_partitions(
        texts, encode_partition, "doc_id bigint, n_tokens bigint, token_ids array<int>"
    )


def decode(token_ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains an unknown id."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64),
            len(tokens) - 1,
        )
        offsets = pa.array(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, tokens.take(ids), mask=id_lists.is_null()
            ),
            b"",
        )

    return arrow_udf(decode_ids, "binary")(token_ids)


def find_last_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each token reachable by merging its own bytes to the pair of tokens in its final merge."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    merges = {}
    for token, rank in ranks.items():
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            min_rank, pos = min(
                (ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if min_rank == math.inf:
                break
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"token {rank} ranks before one of its parts, which no training of merges gives"
                )
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merges


class PrefixEncoder:
    """BPE encoder for a single vocabulary. It caches recent words, so reuse one instance per task."""

    def __init__(
        self, ranks: Mapping[bytes, int], merges: Mapping[int, tuple[int, int]]
    ):
        self._ranks, self._parts = ranks, merges
        self._merged = {parts: token for token, parts in merges.items()}
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._reachable = {
            token: rank
            for token, rank in ranks.items()
            if len(token) == 1 or rank in merges
        }
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._stay_apart, self._packed_ids = BoundedCache(
            self._would_stay_apart
        ), BoundedCache(self._encode_word)
        self._last_piece, self._last_table = b"", []

    def last_tokens(self, piece: bytes, known: Sequence[int] = ()) -> list[int]:
        """Return the last token of each prefix of ``piece``, reusing the precomputed leading entries in ``known``."""
        table = list(known)
        get_id = self._reachable.get
        compatible = self._stay_apart
        for start in range(len(table), len(piece)):
            end = start + 1
            while (token := get_id(piece[start:end])) is None or (
                start and not compatible[table[start - 1], token]
            ):
                start -= 1
            table.append(token)
        return table

    def ids_from(self, last_tokens: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table to recover the token ids."""
        ids = []
        end = len(last_tokens)
        sizes = self._sizes
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= sizes[token]
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, splitting into words at piece boundaries and encoding distinct words once."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        spaces = np.flatnonzero(raw[:-1] == ord(" "))
        splits = np.sort(
            np.r_[
                bounds,
                bounds[0] + spaces[~np.isin(raw[spaces + 1], _WHITESPACE_LEAD_BYTES)],
            ]
        )
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), data
        ).dictionary_encode()

        # Sort the words so that each can reuse most of the previous word's last-token table.
        order = pc.sort_indices(words.dictionary).to_numpy()
        sorted_words = words.dictionary.take(order).to_numpy(zero_copy_only=False)
        packed = pa.array(
            [self._packed_ids[word] for word in sorted_words], pa.large_binary()
        )
        _, byte_offsets, ids = packed.take(
            np.argsort(order)[words.indices.to_numpy()]
        ).buffers()
        id_bounds = (
            np.frombuffer(byte_offsets, np.int64)[np.searchsorted(splits, bounds)]
            // np.dtype(np.intc).itemsize
        )
        return pa.LargeListArray.from_arrays(
            id_bounds, np.frombuffer(ids, np.intc, id_bounds[-1])
        )

    def encode_edited(self, text: str, earlier_ids: np.ndarray) -> np.ndarray:
        """Incrementally encode an edited text, reusing the token ids of unchanged leading and trailing pieces."""
        tokens = [self._tokens[token] for token in earlier_ids.tolist()]
        old_pieces = self._split(b"".join(tokens).decode())
        new_pieces = self._split(text)
        n_prefix = _common_prefix_length(old_pieces, new_pieces)
        n_suffix = _common_prefix_length(
            old_pieces[n_prefix:][::-1], new_pieces[n_prefix:][::-1]
        )
        edit_bounds = [
            len("".join(old_pieces[:end]).encode())
            for end in (n_prefix, len(old_pieces) - n_suffix)
        ]
        start, end = np.searchsorted(
            sizes_to_offsets([len(token) for token in tokens]), edit_bounds
        )
        changed_ids = np.array(
            self._encode_pieces(new_pieces[n_prefix : len(new_pieces) - n_suffix]),
            np.intc,
        )
        return np.concatenate((earlier_ids[:start], changed_ids, earlier_ids[end:]))

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(
            _NEWER_UNICODE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
        )
        return [text[match.start() : match.end()] for match in matches]

    def _encode_word(self, word: str) -> bytes:
        return array("i", self._encode_pieces(self._split(word))).tobytes()

    def _encode_pieces(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in map(str.encode, pieces):
            if piece in self._ranks:
                ids.append(self._ranks[piece])
                continue
            if piece != self._last_piece:
                prefix_table = self._last_table[
                    : _common_prefix_length(piece, self._last_piece)
                ]
                self._last_piece, self._last_table = piece, self.last_tokens(
                    piece, prefix_table
                )
            ids += self.ids_from(self._last_table)
        return ids

    def _would_stay_apart(self, token_pair: tuple[int, int]) -> bool:
        """Undo both tokens' merges in reverse order, checking that no merge across their boundary takes priority."""
        (left, right), rank_limit = token_pair, math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._parts and (right not in self._parts or left > right):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    return sum(takewhile(bool, map(eq, left, right)))
