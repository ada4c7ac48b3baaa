"""Pack documents into training sequences by bounded-space online best fit.

Each task reads its documents once, in order, and keeps a fixed number of open
sequences. A piece goes into the open sequence that it fills best; if none has
room, a new one is opened, and when too many are open the fullest is closed.
Nothing is shuffled or sorted, and a task's memory does not grow with its input.
"""

from __future__ import annotations

import os
import re
import string
import sys
import zlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.shipping import ship_by_value
from rankforge.llm.tables import BLANK_RUN, read_table

ship_by_value(sys.modules[__name__])

CAPACITY = 2048
OPEN_SEQUENCES = 4096
TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 400_000
ID_BYTES = 4
END_OF_DOCUMENT = bytes(ID_BYTES)

SCHEMA = (
    "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, ids binary"
)


class OpenSequences:
    """Open sequences by free space. Bit n of ``spaces`` is set if one has room
    for exactly n more tokens, so the best fit is the lowest set bit at or above
    a piece's length."""

    def __init__(self, capacity: int, most: int, numbers: Iterator[int]):
        self.capacity, self.most, self.numbers = capacity, most, numbers
        self.spaces = 0
        self.by_space: dict[int, list[int]] = {}
        self.open = 0

    def _take(self, space: int) -> int:
        here = self.by_space[space]
        sequence = here.pop()
        if not here:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of length tokens and its offset there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open >= self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, next(self.numbers)
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def _byte_letters() -> dict[int, int]:
    """The character by which a byte-level vocabulary writes each byte: printable
    ones stand for themselves, the others follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {b: 256 + n for n, b in enumerate(rest)}


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers.

    The tokenizer never joins text across ASCII blanks, nor letters with signs.
    So each distinct word is encoded once, and most words are a run of Latin
    letters, which goes to the tokenizer's model directly, and a few signs.
    """

    SIGNS = string.punctuation
    LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    # Blanks to Python, but signs to the tokenizer.
    SEPARATORS = "\x1c\x1d\x1e\x1f"

    def __init__(self, path: str, most: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.tokenize = self.tokenizer.model.tokenize
        size = self.tokenizer.get_vocab_size()
        self.data = [i.to_bytes(ID_BYTES, "little") for i in range(size)]
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([self.data[i] for i in ids])

    def _run(self, run: str) -> bytes:
        if run not in self.runs:
            spelt = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
            data = self.data
            self.runs[run] = b"".join([data[token.id] for token in self.tokenize(spelt)])
        return self.runs[run]

    def _word(self, word: str) -> bytes:
        run = word.rstrip(self.SIGNS)
        if not (run.isascii() and run.isalpha() or self.LATIN.fullmatch(run)):
            return self._whole(word)
        signs = word[len(run) :]
        if signs and signs not in self.runs:
            self.runs[signs] = self._whole(signs)
        return self._run(run.lower()) + (self.runs[signs] if signs else b"")

    def _split(self, text: str) -> list[str]:
        odd = any(sign in text for sign in self.SEPARATORS)
        return re.split(BLANK_RUN, text) if odd else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.words) > self.most:
            self.words, self.runs = {}, {}
        split = [self._split(text) for text in texts]
        for word in set().union(*split):
            if word not in self.words:
                self.words[word] = self._word(word)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def _packer(tokenizer: str, capacity: int, most_open: int, with_ids: bool):
    """A function for mapInArrow from (key, text) to pieces."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(tokenizer)
        bins = OpenSequences(capacity, most_open, count(TaskContext.get().partitionId() << 40))
        width = capacity * ID_BYTES
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [text or "" for text in part.column("text").to_pylist()]
                rows, origin = [], []
                for row, ids in enumerate(encoder.encode(texts)):
                    ids += END_OF_DOCUMENT
                    for piece, first in enumerate(range(0, len(ids), width)):
                        data = ids[first : first + width]
                        length = len(data) // ID_BYTES
                        rows.append(
                            (piece, first // ID_BYTES, length, zlib.crc32(data),
                             *bins.place(length), data if with_ids else None)
                        )
                        origin.append(row)
                kinds = [pa.int32(), *[pa.int64()] * 5, pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(origin)), *columns],
                    names=["key", *(c.split()[0] for c in SCHEMA.split(", "))],
                )

    return pack


def pack_documents(
    docs: DataFrame,
    key: str,
    tokenizer: str,
    capacity: int = CAPACITY,
    most_open: int = OPEN_SEQUENCES,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: where its tokens stand in which sequence.

    A document is the ids of its text and an end id; a NULL text is only the end
    id. Documents longer than capacity are cut into full pieces and a rest. ids
    holds a piece's tokens as little-endian 32-bit numbers; leave them out with
    with_ids=False. Rows with equal keys are packed separately.
    """
    rows = docs.select(F.col(key).alias("key"), "text")
    kind = rows.schema["key"].dataType.simpleString()
    packed = rows.mapInArrow(
        _packer(tokenizer, capacity, most_open, with_ids), f"key {kind}, {SCHEMA}"
    ).withColumnRenamed("key", key)
    return packed if with_ids else packed.drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_table(spark, folder, "documents"), "doc_id", tokenizer, with_ids=False)
