"""Cross-entropy difference between a target and a background language model.

Both are models of the next word given the words before it, so they share one
vocabulary, are smoothed alike, and differ only in the texts they are counted
on. A document that the target model predicts better than the background model
resembles the target texts. No text counts in the models that score it, as
every text would resemble itself.

What is counted grows with the corpus: every sequence of up to three words.
Documents are counted and scored in runs. A run sends the sequences it holds,
sorted and packed, to the tasks that add them up, each for a range of sequences.
These answer with the totals in the same order, so no sequence travels back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.tables import scan
from ridgeline.operators.joins import broadcast_if_small
from ridgeline.sources.storage import cut_lineage

#: Length of the longest counted sequences: the predicted word and those before it.
ORDER = 3
#: Added to the count of every word where no word before it counts.
SMOOTHING = 0.01
#: Occurrences of a context that weigh as much as the prediction without its first word.
BACK_OFF = 2.0
#: Documents in a run.
RUN = 2048
#: Bytes of text for each task that adds up sequences.
SHARE = 8_000_000
#: Bits of a sequence's code beyond those that number all bytes of the corpus. So
#: about one unseen sequence in 3,000 is taken for another, however large it is.
SPARE = 12

COUNTED = "place long, first long, last long, share long, size long, codes binary, n binary, n_target binary"

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: The two lowest bits of a code are the length of its sequence.
_LENGTH = 3


def sequences(text: bytes | None, bits: int) -> list[np.ndarray]:
    """Codes of the 0, 1, ... ``ORDER`` words up to each word of a text and its end.

    Words are split at ASCII white space, and A-Z count as lower case. Each
    list starts at the first word that has enough words before it. A text
    without words has no sequences.
    """
    words = (text or b"").lower().split()
    if not words:
        return [np.empty(0, np.int64)] * (ORDER + 1)
    # no word is empty, so the empty one marks the end
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, [*words, b""]), np.uint64, len(words) + 1)
    found, run = [np.zeros(len(hashes), np.int64)], np.zeros(len(hashes) + 1, np.uint64)
    for length in range(1, ORDER + 1):
        run = (run[:-1] ^ (run[:-1] >> np.uint64(32))) * _STEP + hashes[length - 1 :]
        found.append((run >> np.uint64(64 - bits) & ~np.uint64(_LENGTH) | np.uint64(length)).view(np.int64))
    return found


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in little space: compressed byte by byte, the highest bytes together."""
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _held(found: list[np.ndarray], target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different codes of some texts, in order, with their counts in all and in target texts."""
    nothing = np.empty(0, np.int64)
    codes, n = np.unique(np.concatenate([nothing, *found]), return_counts=True)
    known, hits = np.unique(np.concatenate([nothing, *(f for f, t in zip(found, target) if t)]), return_counts=True)
    in_target = np.zeros_like(n)
    in_target[np.searchsorted(codes, known)] = hits
    return codes, n, in_target


def _counted(shares: int, bits: int):
    """Each run's codes with their counts in all and in target texts, one row per share.

    A run may come in several batches, each with a stretch of its rows.
    """
    edges = np.arange(1, shares) * (2.0**bits / shares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for place, rows in frame.groupby("place"):
                found = [np.concatenate(sequences(text, bits)) for text in rows["text"]]
                codes, n, in_target = _held(found, rows["target"])
                ends = [0, *np.searchsorted(codes, edges), len(codes)]
                parts = [(share, *ab) for share, ab in enumerate(zip(ends, ends[1:])) if ab[0] < ab[1]]
                same = (place, rows["at"].min(), rows["at"].max())
                numbers = [[*same, share, end - begin] for share, begin, end in parts]
                packed = [
                    [_pack(np.diff(codes[a:b], prepend=0)), _pack(n[a:b]), _pack(in_target[a:b])] for _, a, b in parts
                ]
                if parts:
                    columns = [pa.array(c, pa.int64()) for c in zip(*numbers)] + [pa.array(c) for c in zip(*packed)]
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COUNTED.split(", ")])

    return run


def _added(asked: pa.Table) -> pa.Table:
    """The rows of one share with the counts of all other runs instead of their own."""
    sizes = asked.column("size").to_pylist()
    lists = {c: [_unpack(x.as_py(), n) for x, n in zip(asked.column(c), sizes)] for c in ("codes", "n", "n_target")}
    codes, where = np.unique(np.concatenate([np.cumsum(c) for c in lists["codes"]]), return_inverse=True)
    words = int((codes & _LENGTH == 1).sum())
    answer = asked.drop_columns(["codes", "n", "n_target"])
    for name in ("n", "n_target"):
        own = np.concatenate(lists[name])
        others = np.bincount(where, own).astype(np.int64)[where] - own
        answer = answer.append_column(name, pa.array(map(_pack, np.split(others, np.cumsum(sizes)[:-1])), pa.binary()))
    # the number of different words is told once
    return answer.append_column("words", pa.array([words] + [0] * (len(sizes) - 1), pa.int64()))


def _loss(counts: list[np.ndarray], vocabulary: int) -> float:
    """Mean loss of a text's words, given the counts of its ``sequences``."""
    chance = (counts[1] + SMOOTHING) / (counts[0] + SMOOTHING * vocabulary)
    for length in range(2, min(ORDER, len(chance)) + 1):
        context = counts[length - 1][:-1]
        chance[length - 1 :] = (counts[length] + BACK_OFF * chance[length - 1 :]) / (context + BACK_OFF)
    return float(-np.log(chance[:-1]).mean())


def _scored(vocabulary: int, bits: int):
    def run(key: tuple, texts: pa.Table, totals: pa.Table) -> pa.Table:
        texts = texts.sort_by("at")
        at, target = texts.column("at").to_numpy(), texts.column("target").to_numpy()
        held = [sequences(text, bits) for text in texts.column("text").to_pylist()]
        # the last code keeps the arrays from being empty
        codes, counts = [np.array([np.iinfo(np.int64).max])], ([np.zeros(1, np.int64)], [np.zeros(1, np.int64)])
        for (first, last), part in totals.to_pandas().sort_values("share").groupby(["first", "last"]):
            rows = slice(np.searchsorted(at, first), np.searchsorted(at, last, "right"))
            found, *own = _held([np.concatenate(h) for h in held[rows]], target[rows])
            codes.append(found)
            for count, mine, name in zip(counts, own, ("n", "n_target")):
                count.append(mine + np.concatenate([_unpack(*packed) for packed in zip(part[name], part["size"])]))
        codes, places = np.unique(np.concatenate(codes), return_index=True)
        in_all, in_target = (np.concatenate(count)[places] for count in counts)
        n_words, means = [], ([], [])
        for found, chosen in zip(held, target):
            n_words.append(max(0, len(found[0]) - 1))
            if not n_words[-1]:
                for mean in means:
                    mean.append(None)
                continue
            own, places, n = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
            known = np.searchsorted(codes, own)
            ends = np.cumsum([len(f) for f in found])[:-1]
            for mean, total, counted in zip(means, (in_target, in_all), (chosen, True)):
                mean.append(_loss(np.split((total[known] - n * counted)[places], ends), vocabulary))
        return pa.table(
            {
                "kept": texts.column("kept"),
                "n_tokens": pa.array(n_words, pa.int64()),
                "target_loss": pa.array(means[0], pa.float64()),
                "background_loss": pa.array(means[1], pa.float64()),
            }
        )

    return run


def score_difference(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``documents`` without text, with both losses per token and their difference.

    ``documents`` is a table read from Parquet files. The target model is
    counted on the documents whose doc_id is in ``target_ids``, the background
    model on all documents, both without the scored one. Tokens are words and
    losses are in nats per word; ``difference`` is the target loss less the
    background loss, so lower is closer to the target.

    Texts that are null or have no words have no tokens and null losses. Without
    any target text, the target model gives every word the same probability. Repeated rows
    count and are scored as often as they occur. Other columns stay, but those of
    the new names are replaced.
    """
    new = ["n_tokens", "target_loss", "background_loss", "difference"]
    chosen = target_ids.select(F.col("doc_id").alias("chosen")).distinct().withColumn("target", F.lit(True))
    texts = documents.select(
        F.struct(*[c for c in documents.columns if c not in ("text", *new)]).alias("kept"),
        F.col("text").cast("binary").alias("text"),
        F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / RUN)).alias("place"),
        F.col("_metadata.row_index").alias("at"),
    )
    texts = texts.join(broadcast_if_small(chosen), F.col("kept.doc_id") == F.col("chosen"), "left")
    texts = texts.select("kept", "text", "place", "at", F.coalesce("target", F.lit(False)).alias("target"))

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares, bits = 1 + size // SHARE, min(62, size.bit_length() + SPARE)
    counts = texts.select("place", "at", "text", "target").mapInArrow(_counted(shares, bits), COUNTED)
    totals = cut_lineage(
        counts.groupBy("share").applyInArrow(
            _added, "place long, first long, last long, share long, size long, n binary, n_target binary, words long"
        )
    )
    vocabulary = totals.agg(F.sum("words")).first()[0] or 0
    schema = T.StructType([texts.schema["kept"]]).add("n_tokens", "long")
    schema = schema.add("target_loss", "double").add("background_loss", "double")
    scored = texts.groupBy("place").cogroup(totals.groupBy("place")).applyInArrow(_scored(vocabulary, bits), schema)
    return scored.select("kept.*", *new[:-1], (F.col("target_loss") - F.col("background_loss")).alias("difference"))


def document_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles those labelled as good."""
    good = scan(spark, tables_dir, "labels").filter("quality = 1")
    return score_difference(scan(spark, tables_dir, "documents").select("doc_id", "text"), good)
