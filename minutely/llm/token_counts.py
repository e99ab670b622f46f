"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a word.
Dynamic programming over the word's characters keeps, for each position, only
the best score and the number of pieces behind it. Where two splits score the
same, the one whose last piece is longer stays, as unigram tokenizers do.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from minutely.llm import words
from minutely.llm.lexicon import Lexicon

PIECES_FILE = "piece_bpe_32k.model"
#: Stands for the white space before a word.
MARK = "▁"
#: How far below the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


def load_pieces(path: str) -> dict[str, float]:
    """Pieces and log probabilities of a vocabulary file.

    The file ranks its pieces by frequency; Zipf's law turns a rank into a
    probability. Control pieces and single bytes are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(normal) + 1)))
    ranked = sorted(normal, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ranked, 1)}


class PieceCounter:
    """Counts the pieces of the best split of a word."""

    def __init__(self, pieces: Mapping[str, float]):
        import ahocorasick

        self._found = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._found.add_word(piece, (len(piece), score))
        if pieces:
            self._found.make_automaton()
        self._unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self._any = bool(pieces)

    def count(self, word: str) -> int:
        """Pieces of ``word``; a character in no piece counts as its UTF-8 bytes."""
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        if self._any:
            for last, piece in self._found.iter(word):
                ending[last + 1].append(piece)
        best, count = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            top, number, single = -math.inf, 0, False
            for length, score in sorted(ending[end], reverse=True):
                single |= length == 1
                total = score + best[end - length]
                if total > top:
                    top, number = total, count[end - length] + 1
            if not single:
                total = self._unknown + best[end - 1]
                if total > top:
                    top, number = total, count[end - 1] + len(word[end - 1].encode("utf-8"))
            best[end], count[end] = top, number
        return count[n]


_lexicons: dict[str, Lexicon] = {}


def count_tokens(docs: DataFrame, pieces_path: str | None = None) -> DataFrame:
    """Count words and tokens of every text (``doc_id``, ``text``); other columns are left out.

    Words are split at ASCII white space and take the mark of a space before
    them. Returns ``doc_id``, ``n_words`` and ``n_tokens``, one row per input
    row; a null, empty or blank text has none.
    """
    path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _lexicons:
            counter = PieceCounter(shared.value)
            _lexicons[path] = Lexicon(lambda texts: [[counter.count(MARK + t.decode("utf-8"))] for t in texts])
        for batch in words.slices(batches):
            found = words.words(batch.column("text"))
            tokens = np.zeros(len(found.hashes) + 1, np.int64)
            if len(found.hashes):
                text_of = lambda at: [found.data[found.starts[i] : found.ends[i]].tobytes() for i in at]
                tokens[1:] = np.cumsum(_lexicons[path].look_up(found.hashes, text_of)[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.first)), pa.array(np.diff(tokens[found.first]))],
                names=["doc_id", "n_words", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
