"""Tokenize documents and pack them into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.session import materialize, ship_package, table

CAPACITY = 2048
#: A bin with at most this many free places is finished.
NEARLY_FULL = 8
#: Items packed together in one task.
TASK_ITEMS = 50_000
#: Another round must save at least this share of the bins left over.
WORTHWHILE = 0.002
TOKENIZER = "word_bpe_49k.json"
#: Appended to every document.
END_ID = 0

#: Words whose ids a task remembers (about 60 MB), and the longest of them.
_CACHED_WORDS, _CACHED_LENGTH = 400_000, 48
#: Letters that have one code point in every normal form that composes them, and marks that never join a contraction.
_LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº")
_MARKS = "!\"#$%&()*+,-./:;=?@[]^_`{}~"
_PLAIN = re.compile(f"([{_LETTERS}]+)([{re.escape(_MARKS)}]*)")


class WordTokenizer:
    """Token ids as little-endian uint32 bytes, with a cache of frequent words.

    For tokenizers that never join text across a space or a line break.  Most
    new words are letters, perhaps with marks after them.  If the tokenizer
    keeps letters together and apart from marks, its model gets such words
    directly, which takes a fraction of the time of its whole way.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._encode, self._model = tokenizer.encode, tokenizer.model
        self._letters = self._plain_letters(tokenizer)
        self.forget()

    @staticmethod
    def _plain_letters(tokenizer) -> dict[int, str]:
        """What the model gets for each letter, or nothing if that depends on the letters beside it."""

        def pieces(text: str) -> list[str]:
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

        letters = {ord(c): "".join(pieces(c)) for c in _LETTERS}
        for word in (_LETTERS, _LETTERS[::-1], _LETTERS[::3] + _LETTERS[1::3]):
            for marks in ("", *_MARKS, _MARKS):
                if pieces(word + marks) != [word.translate(letters), *pieces(marks)]:
                    return {}
        return letters

    def forget(self) -> None:
        """Free the cache: workers outlive their tasks."""
        self._known: dict[str, bytes] = {"": b""}
        self._tails: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self._known
        new = list(set(words).difference(known))
        if new:
            if len(known) > _CACHED_WORDS:
                self.forget()
                known = self._known
                new = [word for word in set(words) if word]
            others = self._learn_plain(new) if self._letters else new
            if others:
                self._learn(others)
        ids = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > _CACHED_LENGTH:
                del known[word]
        return ids

    def _learn(self, words: list[str]) -> None:
        """Add the ids of any words to the cache."""
        found = self._encode("\n".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        begins = np.cumsum([0, *(len(word) + 1 for word in words)])
        cuts = (4 * np.searchsorted([start for start, _ in found.offsets], begins)).tolist()
        for word, low, high in zip(words, cuts, cuts[1:]):
            self._known[word] = ids[low:high]

    def _learn_plain(self, words: list[str]) -> list[str]:
        """Add the ids of words of letters, with or without marks after them, to the cache; return the others."""
        known, tails, letters, tokenize, others = self._known, self._tails, self._letters, self._model.tokenize, []
        for word in words:
            plain = _PLAIN.fullmatch(word)
            if plain is None:
                others.append(word)
                continue
            stem, marks = plain.groups()
            ids = known.get(stem) if marks else None
            if ids is None:
                ids = np.array([token.id for token in tokenize(stem.translate(letters))], "<u4").tobytes()
            if marks:
                if marks not in tails:
                    tails[marks] = np.array(self._encode(marks, add_special_tokens=False).ids, "<u4").tobytes()
                ids += tails[marks]
            known[word] = ids
        return others


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], int]:
    """Bin of each item, longest first into the fullest bin that still holds it."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes, n_bins, chosen = 0, 0, [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = open_sizes >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                open_sizes ^= 1 << room
        else:
            room, at = capacity, n_bins
            n_bins += 1
        chosen[item] = at
        free[room - size].append(at)
        open_sizes |= 1 << (room - size)
    return chosen, n_bins


def _pack(items: pa.Table, capacity: int) -> pa.RecordBatch:
    """Join items into bins; the pieces of a bin get their places in it."""
    chosen, n_bins = best_fit(items.column("length").to_pylist(), capacity)
    pieces = items.column("pieces").combine_chunks()
    order = np.argsort(chosen, kind="stable")
    pieces = pieces.take(pa.array(order))
    count = np.asarray(pc.list_value_length(pieces))
    flat = pieces.flatten()
    owner = np.repeat(np.asarray(chosen)[order], count)
    length = np.asarray(flat.field("length"))
    ends = np.searchsorted(owner, np.arange(n_bins + 1))
    before = np.concatenate([[0], np.cumsum(length)])
    names = [f.name for f in flat.type]
    columns = [flat.field(name) for name in names]
    columns[names.index("offset")] = pa.array(before[:-1] - before[ends[owner]])
    bins = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(columns, names=names))
    return pa.RecordBatch.from_arrays([pa.array(before[ends[1:]] - before[ends[:-1]]), bins], names=["length", "pieces"])


def tokenized_pieces(documents: DataFrame, id_column: str, text: str, capacity: int, tokenizer: str) -> DataFrame:
    """(id, piece, start, length, ids_crc32) for each piece of at most `capacity` tokens."""
    ship_package(documents.sparkSession)
    end = np.array([END_ID], "<u4").tobytes()
    names = ["row", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer)
        for batch in batches:
            found = []
            for row, value in enumerate(batch.column("text")):
                ids = encode(value.as_py() or "") + end
                for piece, low in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[low : low + 4 * capacity]
                    found.append((row, piece, low // 4, len(part) // 4, crc32(part)))
            columns = dict(zip(names, map(pa.array, zip(*found)))) if found else None
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(columns["row"]), columns["piece"].cast(pa.int32()), *(columns[c] for c in names[2:])],
                    names=["id", *names[1:]],
                )
        encode.forget()

    source = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def packed_sequences(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
    task_items: int = TASK_ITEMS,
) -> DataFrame:
    """Place every document in sequences of at most `capacity` tokens.

    A document is its token ids and an end id; one that is too long for a
    sequence is cut into full pieces and a last one.  One row per piece: the
    id, piece, start (ids before it in its document), length, ids_crc32,
    sequence_id and offset in the sequence.  A null text counts as empty, and
    repeated rows are packed separately.  `tokenizer` is the path of a
    tokenizer file on every worker, by default in the folder TOKENIZER_DIR.

    Each task packs its share of the pieces by best fit and sets aside the
    bins that are nearly full.  The others are items of the next round, in
    fewer tasks, until one task has seen them all or rounds stop paying.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = materialize(tokenized_pieces(documents, id_column, text, capacity, tokenizer))
    piece = F.struct("id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("bigint").alias("offset"))
    items = pieces.select("length", F.array(piece).alias("pieces"))
    schema = items.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if held:
            yield _pack(pa.Table.from_batches(held), capacity)

    finished, left = [], pieces.count()
    while left:
        tasks = -(-left // task_items)
        bins = materialize(items.repartition(tasks).mapInArrow(run, schema))
        items = bins.where(F.col("length") < capacity - NEARLY_FULL)
        before, left = left, items.count()
        if tasks == 1 or (finished and left > before * (1 - WORTHWHILE)):
            finished.append(bins)
            break
        finished.append(bins.where(F.col("length") >= capacity - NEARLY_FULL))
    sequences = finished[0] if finished else items
    for more in finished[1:]:
        sequences = sequences.union(more)
    return (
        sequences.withColumn("sequence_id", F.monotonically_increasing_id())
        .select("sequence_id", F.explode("pieces").alias("p"))
        .select(F.col("p.id").alias(id_column), "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")
    )


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document under `root`, packed into sequences of 2048 tokens."""
    return packed_sequences(table(spark, root, "documents"))
