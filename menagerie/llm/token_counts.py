"""Compute unigram tokenizer token counts without materializing the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a text. The Viterbi pass then stores only the best score and
its token count for each prefix, so it needs no lattice or backpointers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from menagerie.llm.batches import BoundedCache, map_partitions
from menagerie.llm.corpus import select_id_and_text

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each input row's ``doc_id`` and the ``n_tokens`` of its highest-scoring segmentation.

    The normalisation rules and vocabulary are loaded from a SentencePiece model file; see ``unigram_scores``.

    Null or empty text has zero tokens. Ids are passed through unchanged, including nulls and duplicates. Extra columns
    are ignored, and empty input produces empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_broadcast.value)
        counter = ViterbiCounter.of_model(model)
        for batch in batches:
            counts = [
                counter.count(model.normalize(text))
                for text in batch["text"].to_pylist()
            ]
            yield {"doc_id": batch["doc_id"], "n_tokens": counts}

    return map_partitions(
        select_id_and_text(docs), count_partition, "doc_id bigint, n_tokens bigint"
    )


def unigram_scores(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each non-special piece.

    Unigram models store these directly. BPE models store integer ranks, so probabilities are derived from piece ids
    using Zipf's law. Those scores are rounded to multiples of 1/16, so sums are exact even in single precision.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = range(model.get_piece_size())
    scores = {
        n: model.get_score(n)
        for n in ids
        if not any(is_special(n) for is_special in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        total = sum(1 / (n + 1) for n in scores)
        scores = {n: round(-16 * math.log((n + 1) * total)) / 16 for n in scores}
    return {model.id_to_piece(n): score for n, score in scores.items()}


class ViterbiCounter:
    """Token counter for normalised text. Scores are accumulated in double precision.

    Tie-breaking matches the SentencePiece and ``tokenizers`` libraries: among equal-scoring paths to a position, the
    one with the longest last piece is kept. With ``byte_fallback``, an out-of-vocabulary character counts as one
    token per UTF-8 byte; otherwise, a run of such characters counts as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        # If no piece crosses from a word into the following space, words can be segmented and cached independently.
        can_split_words = SPACE_MARKER in scores and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self._split = re.compile(
            f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+"
            if can_split_words
            else "(?s).+"
        ).findall
        self._counts = BoundedCache(self._best_count)

    @classmethod
    def of_model(cls, model: sentencepiece.SentencePieceProcessor) -> ViterbiCounter:
        return cls(
            unigram_scores(model),
            byte_fallback=any(map(model.is_byte, range(model.get_piece_size()))),
        )

    def count(self, normalised_text: str) -> int:
        return sum(map(self._counts.__getitem__, self._split(normalised_text)))

    def _best_count(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for last_pos, (size, score, n_tokens) in self._steps(text):
            start, end = last_pos + 1 - size, last_pos + 1
            if (path_score := best_scores[start] + score) > best_scores[end]:
                if not n_tokens:
                    n_tokens = start not in unknown_ends
                    unknown_ends.add(end)
                best_scores[end], counts[end] = path_score, counts[start] + n_tokens
        return counts[-1]

    def _steps(self, text: str):
        """Return ``(last_pos, (size, score, n_tokens))`` for each match, ordered by position, then longest first.

        A token count of zero marks an unknown character, which is merged with any preceding run of unknowns.
        """
        matches = self._pieces.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown = (
            (
                pos,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for pos, character in enumerate(text)
            if character not in self._characters
        )
        return sorted([*matches, *unknown], key=itemgetter(0))
