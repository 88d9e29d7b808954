"""Losses of the two language models against a direct computation."""

from collections import Counter
from math import log

import numpy as np
import pytest

from ridgeline.llm import cross_entropy as ce


def direct_loss(text: str, others: list[str], vocabulary: int) -> float:
    """Mean loss of a text's words under counts of ``others``, backing off from three words."""
    counts = Counter()
    for other in others:
        words = [*other.lower().split(), ""]
        if len(words) > 1:
            counts.update(tuple(words[i : i + n]) for n in range(4) for i in range(len(words) - n + 1 - (n == 0)))
    words, losses = [*text.lower().split(), ""], []
    for i in range(len(words) - 1):
        chance = (counts[(words[i],)] + ce.SMOOTHING) / (counts[()] + ce.SMOOTHING * vocabulary)
        for n in range(2, min(i + 1, 3) + 1):
            seen = tuple(words[i - n + 1 : i + 1])
            chance = (counts[seen] + ce.BACK_OFF * chance) / (counts[seen[:-1]] + ce.BACK_OFF)
        losses.append(-log(chance))
    return sum(losses) / len(losses)


@pytest.mark.parametrize("files", [1, 3])
def test_losses_equal_a_direct_computation(spark, tmp_path, files):
    draw = np.random.default_rng(8)
    texts = [" ".join(draw.choice(list("abcdEFG"), draw.integers(1, 40))) for _ in range(60)]
    texts += [texts[0], None, "", " \n"]
    rows = [(i, t, i * 10, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, place long, n_tokens string")
    frame.repartition(files).write.parquet(str(tmp_path / "t"))
    targets = [i for i in range(len(texts)) if i % 3 == 0]
    chosen = spark.createDataFrame([(i,) for i in targets], "doc_id long")
    found = {r.doc_id: r for r in ce.score_difference(spark.read.parquet(str(tmp_path / "t")), chosen).collect()}
    assert len(found) == len(texts) and all(r.place == 10 * i for i, r in found.items())
    vocabulary = len({w for t in texts if t for w in t.lower().split()}) + 1
    for i, text in enumerate(texts):
        if not (text or "").split():
            assert (found[i].n_tokens, found[i].difference) == (0, None)
            continue
        others = [t or "" for j, t in enumerate(texts) if j != i]
        in_target = [texts[j] or "" for j in targets if j != i]
        assert found[i].background_loss == pytest.approx(direct_loss(text, others, vocabulary))
        assert found[i].target_loss == pytest.approx(direct_loss(text, in_target, vocabulary))


def test_packed_numbers_come_back():
    for numbers in ([], [0], [5, -3, 2**62, 1]):
        assert ce._unpack(ce._pack(np.array(numbers, np.int64)), len(numbers)).tolist() == numbers
