"""Packing of tokenised documents into sequences of a fixed length.

How pieces combine depends on their lengths alone, and there are no more
lengths than a sequence has tokens. So the plan is made on the number of pieces
of each length: which lengths share a sequence, and how many sequences look like
that. The table of pieces is never sorted by size or searched. Every piece finds
its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ridgeline.llm.prefix_sums import running_totals
from ridgeline.llm.tables import scan
from ridgeline.sources.storage import cut_lineage

#: Tokens of a sequence, and the id that ends every document.
CAPACITY, END = 4096, 1
#: Pieces that are ranked together: this many consecutive ones, as a power of 2.
RANKED = 12
#: Bytes of texts, about, whose words are looked up together.
STRETCH = 1 << 22
#: Words whose ids are remembered; beyond that, remembering starts anew.
WORDS = 1 << 20


def _edges(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and where the last one ends."""
    return np.append(0, np.cumsum(sizes))


class WordIds(dict):
    """Token ids of texts, with every different word encoded only once.

    No token and no rule of these tokenizers reaches across white space, so the
    ids of a text are those of its words one after another. Nor do they reach from
    a letter to the full stops and commas that end a word, so "word", "word," and
    "word." are encoded as one word and two endings.
    """

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        ids, sizes = self.joined(pa.array(texts, pa.binary()))
        ends = np.cumsum(sizes)
        return [ids[end - size : end] for end, size in zip(ends, sizes)]

    def joined(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (binary, UTF-8) in one array, and how many each text has."""
        if len(self) > WORDS:
            self.forget()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, b"").cast(pa.string()))
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in different if word not in self])
        numbers = self._numbers(different)[words.indices.to_numpy()]
        ids, sizes = self._gather(numbers)
        last = np.cumsum(pc.list_value_length(split).to_numpy())
        return ids, np.diff(_edges(sizes)[last], prepend=0)

    def _numbers(self, words: Iterable[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64)

    def _gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(begins - before, sizes) + np.arange(sizes.sum())], sizes

    def _learn(self, words: list[str]) -> None:
        ended, parts = [], {}
        for word in words:
            stem = word.rstrip(".,")
            # only letters that every version of Unicode knows as such
            if len(stem) < len(word) and stem[-1:].isalpha() and stem[-1] < "\u0530":
                ended.append(word)
                parts[stem] = parts[word[len(stem) :]] = None
            else:
                parts[word] = None
        self._add(new := [part for part in parts if part not in self], *self._encoded(new))
        pairs = ((stem := word.rstrip(".,"), word[len(stem) :]) for word in ended)
        ids, sizes = self._gather(self._numbers(chain.from_iterable(pairs)))
        self._add(ended, ids, sizes.reshape(-1, 2).sum(axis=1))

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.update(zip(words, range(len(self), len(self) + len(words))))
        self.ids = np.append(self.ids, ids)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes words as one text, which is faster, and tells their ids apart by place."""
        found = self.library.encode(" ".join(words), add_special_tokens=False)
        begins = np.cumsum([0, *(len(word) + 1 for word in words)])
        places = np.fromiter(map(itemgetter(0), found.offsets), np.int64)
        return np.array(found.ids, np.uint32), np.diff(np.searchsorted(places, begins))


@cache
def _word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's content, by default of the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of every document's ``text``, cut into pieces of ``capacity``.

    One row per piece: the document's other columns, ``piece`` (int, from 0),
    ``start`` and ``length`` (long, in tokens) and ``ids`` (binary, unsigned
    32-bit little-endian). An end token follows each document, so a null, empty
    or blank text is one piece of length 1. Repeated rows are documents of
    their own. Columns of the names given here are replaced.
    """
    new = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids": T.BinaryType()}
    documents = documents.drop(*new).withColumn("text", F.col("text").cast("binary"))
    kept = [f for f in documents.schema.fields if f.name != "text"]
    schema = T.StructType([*kept, *[T.StructField(name, kind) for name, kind in new.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        for batch in batches:
            others, texts = batch.drop_columns(["text"]), batch.column("text")
            bytes_before = np.cumsum([0, *pc.fill_null(pc.binary_length(texts), 0).to_numpy()[:-1]])
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(bytes_before // STRETCH)) + 1):
                ids, sizes = words.joined(texts.take(pa.array(rows)))
                ids, sizes = np.insert(ids, np.cumsum(sizes), END).astype("<u4"), sizes + 1
                counts = -(-sizes // capacity)
                piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = piece * capacity
                lengths = np.minimum(np.repeat(sizes, counts) - starts, capacity)
                edges = pa.array(_edges(lengths) * 4, pa.int32())
                out = others.take(pa.array(np.repeat(rows, counts)))
                for column in (
                    pa.array(piece, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(piece), [None, edges.buffers()[1], pa.py_buffer(ids)]),
                ):
                    out = out.append_column(schema.names[out.num_columns], column)
                yield out

    return documents.mapInArrow(run, schema)


class _Sums:
    """Which sums one, two or three of the lengths still in stock give."""

    def __init__(self, stock: np.ndarray):
        self.stock, self.lengths = stock, [int(n) for n in np.flatnonzero(stock)[::-1]]
        self.within = (1 << len(stock)) - 1
        self.sums = [1]

    def reachable(self, size: int) -> int:
        """An index as bits: bit s is set if some ``size`` lengths add up to s."""
        while len(self.sums) <= size:
            smaller, larger = self.sums[-1], 0
            for n in self.lengths:
                larger |= smaller << n
            self.sums.append(larger & self.within)
        return self.sums[size]

    def filling(self, gap: int, used: Counter, most: int = 3) -> list[int] | None:
        """At most ``most`` lengths that fill ``gap`` exactly, large ones first.

        ``used`` are lengths taken from the stock before.
        """
        for size in range(most + 1):
            if self.reachable(size) >> gap & 1 and (found := self._members(gap, size, used)) is not None:
                return found
        return None

    def _members(self, gap: int, size: int, used: Counter) -> list[int] | None:
        if not size:
            return []
        rest = self.reachable(size - 1)
        for n in self.lengths if size > 1 else [gap]:
            if n <= gap and rest >> (gap - n) & 1 and self.stock[n] > used[n]:
                others = self._members(gap - n, size - 1, used + Counter([n]))
                if others is not None:
                    return [n, *others]
        return None


def plan(counts: np.ndarray) -> list[tuple[Counter, int]]:
    """Sequences as (pieces of each length, how many sequences of this kind).

    ``counts[n]`` is the number of pieces of length n, and the last length is
    that of a full sequence. A sequence starts with the longest piece left. As
    long as no one, two or three lengths fill its gap exactly, it takes the
    longest piece that fits. Each kind is used until a length runs short.
    """
    stock, kinds = counts.astype(np.int64), []
    stock[0] = 0
    sums = _Sums(stock)
    while sums.lengths:
        kind, gap = Counter(), len(stock) - 1
        while gap:
            found = sums.filling(gap, kind) if kind else None
            if found is None:
                found = [next((n for n in sums.lengths if n <= gap and stock[n] > kind[n]), 0)]
            if found == [0]:
                break
            kind.update(found)
            gap -= sum(found)
        times = min(int(stock[n]) // k for n, k in kind.items())
        for n, k in kind.items():
            stock[n] -= k * times
        kinds.append((kind, times))
        if any(not stock[n] for n in kind):
            sums = _Sums(stock)
    return kinds


def _places(kinds: list[tuple[Counter, int]]) -> np.ndarray:
    """Rows (length, first rank, sequences, first sequence, first offset), in order.

    The pieces of one length in one kind of sequence have consecutive ranks. They
    go to its sequences in turn, and then to the next offset.
    """
    rows, ranks, sequence = [], Counter(), 0
    for kind, times in kinds:
        offset = 0
        for n, k in kind.items():
            rows.append((n, ranks[n], times, sequence, offset))
            ranks[n] += k * times
            offset += n * k
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (long): their places in sequences.

    ``length`` has to be from 1 to ``capacity``; rows with another length, or
    none, have null places. Sequences are numbered from 0 and filled from offset 0
    without gaps. Repeated rows are pieces of their own. Other columns stay;
    those named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0).cast("int")
    rows = pieces.select(F.struct("*").alias("row"), length.alias("n"), F.monotonically_increasing_id().alias("at"))
    rows = cut_lineage(rows)
    counts = np.zeros(capacity + 1, np.int64)
    for n, count in rows.groupBy("n").count().collect():
        counts[n] = count
    lengths, ranks, times, sequences, offsets = _places(plan(counts))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.int64(1) << 48  # above any rank
        for batch in batches:
            n, rank = batch.column("n").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(lengths * span + ranks, n * span + rank, side="right") - 1
            turn, order = np.divmod(rank - ranks[at], times[at]) if len(lengths) else (rank, rank)
            found = (sequences[at] + order, offsets[at] + turn * n) if len(lengths) else (rank, rank)
            arrays = [pa.array(column, pa.int64(), mask=n == 0) for column in found]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *arrays], ["row", "sequence_id", "offset"])

    ranked = running_totals(
        rows.withColumn("part", F.shiftright("at", RANKED)), {"rank": F.lit(1)}, ["part"], ["at"], ["n"]
    ).select("row", F.col("n").cast("long").alias("n"), F.col("rank").cast("long").alias("rank"))
    schema = T.StructType([ranked.schema["row"]]).add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(placed, schema).select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence, ready for training.

    ``packed`` has the columns of ``token_pieces`` and ``pack``. Pieces without
    a place are left out.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    whole = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part))
    return packed.filter("sequence_id is not null").groupBy("sequence_id").agg(whole.alias("ids"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 4096 tokens.

    ``ids_crc32`` is the checksum of the piece's token ids.
    """
    documents = scan(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(documents, tokenizer_text()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)
