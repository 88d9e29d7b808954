"""Packing of token pieces against the tokenizer itself and against the fewest sequences."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridgeline.llm.packing import WordIds, pack, plan, sequences, token_pieces, tokenizer_text
from ridgeline.llm.tables import scan
from tests.conftest import data_dir


def least_sequences(lengths: list[int], capacity: int) -> int:
    """By trying every way to fill the first sequence."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    best = len(lengths)
    for size in range(len(rest) + 1):
        for with_it in combinations(range(len(rest)), size):
            if first + sum(rest[i] for i in with_it) <= capacity:
                left = [n for i, n in enumerate(rest) if i not in with_it]
                best = min(best, 1 + least_sequences(left, capacity))
    return best


def test_small_plans_need_at_most_one_sequence_more():
    draw = np.random.default_rng(1)
    extra = 0
    for _ in range(60):
        lengths = draw.integers(1, 21, 7).tolist()
        kinds = plan(np.bincount(lengths, minlength=21))
        packed = Counter()
        for kind, times in kinds:
            assert sum(n * k for n, k in kind.items()) <= 20
            packed.update({n: k * times for n, k in kind.items()})
        assert packed == Counter(lengths)
        more = sum(times for _, times in kinds) - least_sequences(lengths, 20)
        assert more in (0, 1)
        extra += more
    assert extra <= 6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_fill_the_fewest_sequences(spark, folder):
    documents = scan(spark, data_dir(folder), "documents").select("doc_id", "text")
    packed = pack(token_pieces(documents, tokenizer_text())).toPandas()
    library = Tokenizer.from_str(tokenizer_text())
    texts = dict(documents.collect())
    assert len(set(packed["doc_id"])) == len(texts)
    for doc_id, pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == ids
        assert pieces["start"].tolist() == list(range(0, len(ids), 4096))
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert one["offset"].tolist() == [0, *np.cumsum(one["length"])[:-1]]
        assert one["length"].sum() <= 4096
    assert packed["sequence_id"].nunique() == -(-packed["length"].sum() // 4096)


def test_pieces_that_repeat_or_have_no_length(spark):
    rows = [(1, 3)] * 5 + [(2, 7), (3, None), (4, 0), (5, 11), (6, 10)]
    pieces = spark.createDataFrame(rows, "n int, length int").selectExpr("*", "'x' as offset", "n as row", "n as rank")
    found = pack(pieces, 10).collect()
    assert len(found) == 10 and all(r["row"] == r["rank"] == r["n"] for r in found)
    assert {r["n"] for r in found if r["sequence_id"] is None} == {3, 4, 5}
    used = Counter((r["sequence_id"], r["offset"] + i) for r in found if r["offset"] is not None for i in range(r["length"]))
    assert len(used) == 32 and len({s for s, _ in used}) == 4
    assert pack(pieces.limit(0), 10).count() == 0


def test_sequences_join_their_pieces(spark):
    documents = spark.createDataFrame([(1, "one two"), (2, None), (3, " "), (4, "THREE " * 30), (4, "THREE " * 30)], "id int, text string")
    packed = pack(token_pieces(documents, tokenizer_text(), 16), 16)
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in sequences(packed).collect()}
    assert [len(ids) for ids in whole.values()].count(16) >= 4
    for row in packed.collect():
        ids = whole[row["sequence_id"]][row["offset"] :][: row["length"]]
        assert ids.tobytes() == row["ids"]


def test_words_next_to_odd_white_space():
    # made-up text: special tokens, combining marks and control characters
    texts = ["<|endoftext|>x y", "ä ̈b", "!\x1c! don't I'LL\x85z", "ΑΣ Σ.", "\x0b\x0c", "", "x" * 50 + "　y"]
    words, library = WordIds(tokenizer_text()), Tokenizer.from_str(tokenizer_text())
    found = words.encode([t.encode() for t in texts])
    assert [ids.tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_word_with_different_endings_is_encoded_once():
    words, asked = WordIds(tokenizer_text()), []
    library = words.library

    class Recorder:
        def encode(self, text, **options):
            asked.extend(text.split())
            return library.encode(text, **options)

    words.library = Recorder()
    # made-up text: endings after letters, marks, digits and signs
    texts = ["river river, river. ", " brook., 7. I'll. é. é. ). ... <|endoftext|>.", "", "brook river,."]
    found = words.encode([t.encode() for t in texts])
    assert [ids.tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert asked.count("river") == asked.count("brook") == 1
    assert not any(word.startswith(("river", "brook")) and len(word) > 5 for word in asked)
