"""Numbers of tokens by a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; a Viterbi pass keeps, for every place, the best score and the number
of pieces that reach it. Of equal scores the one with the longest last piece
wins, as in the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import text_slices
from foldwise.llm.workers import map_arrow
from foldwise.sources.tables import read_table

#: What a character outside the vocabulary costs below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED = 600_000

_SPACE = "▁"
#: No piece holds a space after another character, nor a line break, so a text's count is the sum over these.
_UNITS = re.compile("[ ▁]*[^ ▁\n]+|[ ▁]+|\n")


class PieceCounts(dict):
    """Number of pieces of each unit of text."""

    def __init__(self, path: str) -> None:
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  A") != f"{_SPACE}ﬁ{_SPACE}{_SPACE}A":
            raise ValueError(f"{path} changes texts before it splits them; only plain vocabularies are supported")
        pieces = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        if any(_SPACE in piece.lstrip(_SPACE) or "\n" in piece for piece in pieces):
            raise ValueError(f"{path} has pieces that reach over spaces or lines")
        self._pieces = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY

    def __missing__(self, unit: str) -> int:
        text = unit.replace(" ", _SPACE)
        best = [0.0] + [float("-inf")] * len(text)
        count = [0] * (len(text) + 1)
        single = [True] + [False] * len(text)  # whether the character before a place is a piece
        reached = 0
        for last, (size, score) in self._pieces.iter(text):
            if last != reached:
                if not (single[last] and last == reached + 1):
                    self._settle(text, best, count, single, reached, last)
                reached = last
            if size == 1:
                single[last + 1] = True
            start = last + 1 - size
            score += best[start]
            if score > best[last + 1]:
                best[last + 1] = score
                count[last + 1] = count[start] + 1
        self._settle(text, best, count, single, reached, len(text))
        self[unit] = count[-1]
        return count[-1]

    def _settle(self, text: str, best: list, count: list, single: list, low: int, high: int) -> None:
        """A character that is no piece itself may also be passed over, at one token per byte."""
        for place in range(low + 1, high + 1):
            if not single[place] and best[place - 1] + self._unknown > best[place]:
                best[place] = best[place - 1] + self._unknown
                count[place] = count[place - 1] + len(text[place - 1].encode())

    def of(self, text: str | None) -> int:
        """Number of tokens of a text; null and empty texts have none."""
        return sum(map(self.__getitem__, _UNITS.findall(f" {text}"))) if text else 0


_counters: dict[str, PieceCounts] = {}


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and n_tokens for every row of `docs`, by the vocabulary file at `vocabulary`.

    The file is a SentencePiece model that leaves texts as they are; its piece
    scores are read as unigram scores, and a character outside the vocabulary
    counts one token per byte. Scores are added exactly, in double precision.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counters.setdefault(vocabulary, None) or PieceCounts(vocabulary)
        _counters[vocabulary] = counts
        for batch in batches:
            for part in text_slices(batch):
                if len(counts) > REMEMBERED:
                    counts.clear()
                found = [counts.of(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "n_tokens"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the 32,000-piece vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
