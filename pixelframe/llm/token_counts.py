"""Token counts under a unigram vocabulary, without building the tokens.

A word's best segmentation is the one with the highest sum of piece scores. An Aho-Corasick automaton lists
every vocabulary piece that occurs in a word, ordered by where it ends, and one pass of dynamic programming
carries the best score and its number of pieces to each position. That is Viterbi decoding reduced to a count.

The rules are those of a unigram tokenizer that marks word starts: spaces become ``▁``, one is put before
the text, and each word is segmented by itself. A character that no piece covers costs ten less than the
lowest score, and neighbouring unknown characters make one token. Of equal sums the longer last piece wins.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.pieces import per_value, tokenizer_file
from pixelframe.session import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Unigram pieces and log-probabilities from a sentencepiece model, in order of id.

    A merge model orders its pieces by rank and has no probabilities. By Zipf's law a piece of rank ``r`` gets
    the log of ``1 / (r + 1)`` over the sum of all of them. Control and byte pieces never match text.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    words = [model.id_to_piece(i) for i in ids
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(words))))
    return [(piece, -math.log(rank + 1) - total) for rank, piece in enumerate(words)]


def word_counter(vocabulary: list[tuple[str, float]]) -> Callable[[str], int]:
    """A function that counts the tokens of one word whose spaces are already marked."""
    import ahocorasick

    matches = ahocorasick.Automaton()
    for piece, score in vocabulary:
        matches.add_word(piece, (len(piece), score))
    matches.make_automaton()
    unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        size = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, match in matches.iter(word):
            ends[last + 1].append(match)
        # At each position: best score, its token count, and whether its last token is unknown.
        best = [(0.0, 0, False)]
        for end in range(1, size + 1):
            found = None
            single = False
            for length, score in sorted(ends[end], reverse=True):
                single |= length == 1
                before, tokens, _ = best[end - length]
                if found is None or before + score > found[0]:
                    found = (before + score, tokens + 1, False)
            if not single:
                before, tokens, open_run = best[end - 1]
                if found is None or before + unknown > found[0]:
                    found = (before + unknown, tokens + (not open_run), True)
            best.append(found)
        return best[size][1]

    return count


def text_counter(vocabulary: list[tuple[str, float]], limit: int = 1_000_000) -> Callable[[str | None], int]:
    """A function that counts the tokens of a text, remembering up to ``limit`` words."""
    count = word_counter(vocabulary)

    class Words(dict):
        def __missing__(self, word: str) -> int:
            if len(self) >= limit:
                self.clear()
            self[word] = tokens = count(SPACE + word)
            return tokens

    known = Words()

    def tokens(text: str | None) -> int:
        if not text:
            return 0
        # A text that starts with a space or mark gets no further one.
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        return sum(map(known.__getitem__, words))

    return tokens


def count_tokens(text: Column, vocabulary: list[tuple[str, float]]) -> Column:
    """The number of unigram tokens in each text; null and empty texts have none."""
    return per_value(lambda: text_counter(vocabulary), "long", pa.int64())(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document under a 32,000-piece unigram vocabulary."""
    vocabulary = read_vocabulary(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", count_tokens(F.col("text"), vocabulary).alias("n_tokens"))
