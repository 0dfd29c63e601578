"""Tokenising whole texts piece by piece, remembering the ids of pieces met before.

Byte-level and word-level BPE tokenizers first split a text by a pattern in which a single space before a
visible character always starts a new token. Text cut at those places can therefore be encoded piece by
piece with the same result, and most pieces of a corpus are words that were encoded before.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, pairwise
from string import ascii_lowercase
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN = "".join(c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "ªµº")
_SIGNS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_MARK = "\x1f"
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: White space in runs, or the mark itself.
_RUNS = f"{_SPACE}{{2}}|{_MARK}"
_BEFORE_WORD = re.compile(r"(?<=.)(?= \S)", re.S)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_pieces(texts: pa.Array) -> pa.Array:
    """The pieces of each text: cut before each space and around each line end.

    That is right where white space stands alone. Runs of it can form one token.
    """
    marked = pc.replace_substring(texts, " ", _MARK + " ")
    return pc.split_pattern(pc.replace_substring(marked, "\n", f"{_MARK}\n{_MARK}"), _MARK)


def split_before_words(text: str) -> list[str]:
    """Cut ``text`` before each space that a visible character follows, which always starts a pre-token."""
    return _BEFORE_WORD.split(text)


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids, each distinct piece of a batch once.

    ``encode_pieces`` gets a list of distinct pieces and returns the ids of each. Pieces are remembered in two tables
    that together take about ``most_bytes``: when the recent one is half of that it becomes the older one, from which
    pieces move back when they are met again. Rare words, of which a corpus has no end, aren't remembered. All this
    changes speed and never results.
    """

    #: Bytes that a remembered piece takes beside its characters and ids, and pieces looked up between size checks.
    ENTRY = 300
    STEP = 20_000

    def __init__(self, encode_pieces: Callable[[list[str]], list[list[int]]], most_bytes: int = 40 << 20):
        self.encode_pieces = encode_pieces
        self.most_bytes = most_bytes
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0  # of the recent table

    def _ids(self, pieces: list[str], often: list[bool]) -> list[bytes]:
        """The ids of distinct pieces, remembered or encoded. Only those met ``often`` are worth remembering."""
        ids: list[bytes] = []
        for at in range(0, len(pieces), self.STEP):
            ids += self._few_ids(pieces[at:at + self.STEP], often[at:at + self.STEP])
            if self.size > self.most_bytes // 2:
                self.older, self.recent, self.size = self.recent, {}, 0
        return ids

    def _few_ids(self, pieces: list[str], often: list[bool]) -> list[bytes]:
        known = self.recent
        ids = list(map(known.get, pieces))
        missing = [i for i, found in enumerate(ids) if found is None]
        if self.older:
            for i in missing:
                ids[i] = self.older.get(pieces[i])
        new = [i for i in missing if ids[i] is None]
        # Signs after a letter are a token of their own, so a known word needs no new merges.
        words = [pieces[i].rstrip(_SIGNS) for i in new]
        words = [w if w[-1:].lower().isalpha() else pieces[i] for i, w in zip(new, words)]
        signs = [pieces[i][len(w):] for i, w in zip(new, words)]
        parts = [part for part in dict.fromkeys(chain(words, signs)) if part and part not in known]
        parts = dict(zip(parts, self._encoded(parts))) | {"": b""}
        for i, word, end in zip(new, words, signs):
            own = parts[word] if word in parts else known[word]
            ids[i] = own + (parts[end] if end in parts else known[end]) if end else own
        for i in missing:
            if often[i]:
                known[pieces[i]] = ids[i]
                self.size += self.ENTRY + len(pieces[i]) + len(ids[i])
        return ids

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, cut from the bytes of all."""
        found = self.encode_pieces(pieces)
        data = array("I", chain.from_iterable(found)).tobytes()
        ends = accumulate((4 * len(ids) for ids in found), initial=0)
        return [data[start:end] for start, end in pairwise(ends)]

    def _joined(self, pieces: pa.Array) -> pa.Array:
        """The ids of each list of pieces, one after another."""
        coded = pieces.flatten().dictionary_encode()
        often = np.bincount(coded.indices, minlength=len(coded.dictionary)) > 1
        ids = pa.array(self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), often.tolist()), pa.binary()).take(coded.indices)
        # All ids already lie in one buffer in the order of the texts, so only the texts' ends are needed.
        ends = np.frombuffer(ids.buffers()[1], "int32", len(ids) + 1) if len(ids) else np.zeros(1, "int32")
        places = pieces.offsets.to_numpy()
        offsets = pa.py_buffer(ends[places - places[0]].astype("int32"))
        return pa.Array.from_buffers(pa.binary(), len(pieces), [None, offsets, ids.buffers()[2]])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as binary values; null and empty texts have none."""
        texts = pc.fill_null(texts, "")
        runs = pc.match_substring_regex(texts, _RUNS).to_numpy(zero_copy_only=False)
        if not runs.any():
            return self._joined(split_pieces(texts))
        order = np.argsort(runs, kind="stable")
        plain, others = np.split(order, [len(runs) - runs.sum()])
        cut = [split_before_words(t) for t in texts.take(pa.array(others)).to_pylist()]
        found = [self._joined(split_pieces(texts.take(pa.array(plain)))),
                 self._joined(pa.array(cut, pa.list_(pa.string())))]
        return pa.concat_arrays(found).take(pa.array(np.argsort(order)))


def slices(batch: pa.Array | pa.RecordBatch, values: pa.Array, most_bytes: int = 4 << 20) -> Iterator:
    """A batch in parts whose ``values`` take about ``most_bytes`` at most, so that what is made from them stays small.

    A longer value is a part of its own, and an empty batch is one part. Free memory goes back to the system after each
    part, since a worker's process outlives its task.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy().astype("int64"))
    starts = [*np.unique(ends // most_bytes, return_index=True)[1].tolist()] or [0]
    for start, end in zip(starts, [*starts[1:], len(ends)]):
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def kept_encoder(make: Callable[..., PieceEncoder], *definition) -> PieceEncoder:
    """``make(*definition)``, kept with all pieces it has learned for later tasks of the same worker process.

    Functions can reach a worker as copies whose globals last for one task, so a module of the process holds it.
    """
    memory = sys.modules.setdefault("piece_encoder_memory", ModuleType("piece_encoder_memory"))
    key = (make.__qualname__, definition)
    if getattr(memory, "key", None) != key:
        memory.key, memory.encoder = key, make(*definition)
    return memory.encoder


def forget_encoders() -> None:
    """Free what :func:`kept_encoder` holds in this process, for tasks that need their memory for other work."""
    sys.modules.pop("piece_encoder_memory", None)


def json_encoder(definition: str) -> PieceEncoder:
    """An encoder for a BPE tokenizer given as the text of its JSON file.

    Special tokens are not added, and their names in a text are ordinary text. A word of Latin letters is one
    pre-token whose form follows letter by letter, so it goes to the merge model directly.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def form(text: str) -> str:
        """What the merge model gets for a text that is one pre-token."""
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))

    forms = {ord(letter): form(letter) for letter in _LATIN}
    forms[ord(" ")] = form(" a").removesuffix(form("a"))
    word, merge = re.compile(f" ?[{_LATIN}]+").fullmatch, tokenizer.model.tokenize
    # Most words are small ASCII letters after a space. If those stand for themselves, only the space has to be replaced.
    same, space = all(forms[ord(letter)] == letter for letter in ascii_lowercase), forms[ord(" ")]

    def formed(piece: str) -> str | None:
        """What the merge model gets for a word of Latin letters; None for other pieces."""
        if same and piece[:1] == " " and piece.isascii() and piece.islower() and piece[1:].isalpha():
            return space + piece[1:]
        return piece.translate(forms) if word(piece) else None

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        ids = [None if text is None else [t.id for t in merge(text)] for text in map(formed, pieces)]
        others = [i for i, found in enumerate(ids) if found is None]
        if others:
            encoded = tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)
            for i, result in zip(others, encoded):
                ids[i] = result.ids
        return ids

    return PieceEncoder(encode_pieces)


def per_array(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str) -> Callable[..., Column]:
    """A column function that applies ``make()``'s function to Arrow arrays of values, made once per task.

    Only this column travels to Python; the other columns of the table stay in the JVM.
    """
    def apply(column: Column) -> Column:
        def batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            function = make()
            for values in arrays:
                for part in slices(values, values):
                    yield function(part)

        batches.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(batches, returns)(column)

    return apply


def per_value(make: Callable[[], Callable], returns: str, arrow: pa.DataType) -> Callable[..., Column]:
    """As :func:`per_array`, for a function of one value."""
    def function() -> Callable[[pa.Array], pa.Array]:
        of_value = make()
        return lambda values: pa.array([of_value(v.as_py()) for v in values], arrow)

    return per_array(function, returns)
