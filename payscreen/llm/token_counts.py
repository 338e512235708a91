"""Count the tokens of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton enumerates the vocabulary's matches in a word, by the place
where they end. For every place, dynamic programming keeps the best score of a split up to
there and its number of pieces. Ties go to the split whose last piece starts first, as the
tokenizer has it. Characters without a piece cost a penalty and count one token per byte.

The vocabulary has no piece that goes on after a word's end, so words (with the space
before them) are scored on their own and kept with their counts. A null text counts 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import small_batches

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MAX_WORDS = 300_000


def read_vocabulary(path_bytes: bytes) -> list[tuple[str, float]]:
    """Ordinary pieces and their scores from a serialised tokenizer model."""
    model = sentencepiece.SentencePieceProcessor(model_proto=path_bytes)
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ordinary]


class PieceCounter(dict):
    """Token counts by word, made when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()

    def __missing__(self, word: str) -> int:
        split = self.known_only if self.single.issuperset(word) else self.with_unknown
        count = split(word)
        if len(word) < 40:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = count
        return count

    def known_only(self, word: str) -> int:
        """Every character is a piece, so every place is reached. Matches come by their end,
        the longest first."""
        scores, counts, reached = [0.0], [0], -1
        for last, (length, score) in self.matches.iter(word):
            before = last + 1 - length
            total = scores[before] + score
            if last > reached:
                scores.append(total)
                counts.append(counts[before] + 1)
                reached = last
            elif total > scores[-1]:
                scores[-1], counts[-1] = total, counts[before] + 1
        return counts[-1]

    def with_unknown(self, word: str) -> int:
        """As above, where some characters can only stand as bytes."""
        by_end: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, match in self.matches.iter(word):
            by_end[last].append(match)
        scores, counts = [0.0], [0]
        for end, matches in enumerate(by_end, 1):
            options = [(scores[end - length] + score, counts[end - length] + 1) for length, score in matches]
            letter = word[end - 1]
            if letter not in self.single:
                options.append((scores[-1] + self.unknown, counts[-1] + len(letter.encode())))
            score, count = max(options, key=lambda option: option[0])
            scores.append(score)
            counts.append(count)
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a whole text; a run of spaces stays with the word after it."""
        if not text:
            return 0
        marked = (" " + text).replace(" ", SPACE)
        parts = marked.split(SPACE)
        total, spaces = 0, 0
        for part in parts[1:]:
            spaces += 1
            if part:
                total += self[SPACE * spaces + part]
                spaces = 0
        return total + (self[SPACE * spaces] if spaces else 0)


def count_tokens(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and n_tokens of every whole text. Other input columns are not read."""
    spark = documents.sparkSession
    content = spark.read.format("binaryFile").load(model_path).select("content").head()[0]
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(bytes(content)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary.value)
        for batch in small_batches(batches):
            counts = [counter.count(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=[id_column, "n_tokens"])

    rows = documents.select(F.col(id_column), F.col(text_column).cast("string"))
    return rows.mapInArrow(count, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, n_tokens long")
