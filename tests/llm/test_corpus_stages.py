"""Stages that turn documents into a training corpus, on made-up documents."""

import time

from ridgeline.llm.minhash import without_copies
from ridgeline.llm.mixing import BLOCK, draw_slots, mix_sources, mixed_documents
from ridgeline.llm.quality import good_documents


def test_a_column_named_score_stays(spark, tmp_path):
    good, poor = "A plain sentence with several different words stands here. " * 4, "### ### $$ 0 0 0 ###\n" * 20
    rows = [(i, (good if i % 2 else poor) + str(i), i * 10) for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    kept = {r.doc_id: r.score for r in good_documents(documents, labels).collect()}
    assert kept == {i: i * 10 for i in range(1, 80, 2)}


def test_mixed_text_keeps_its_order_in_linear_time(spark, tmp_path):
    def seconds(words: int) -> float:
        rows = [(1, " ".join(f"w{i}" for i in range(words)), "b"), (2, "x " * 3 * words, "a")]
        path = str(tmp_path / f"t{words}")
        spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(path)
        began = time.monotonic()
        mixed = mixed_documents(spark.read.parquet(path)).collect()
        took = time.monotonic() - began
        for row in mixed:
            if row.doc_id == 1:
                for line in row.text.split("\n"):
                    numbers = [int(w[1:]) for w in line.split()]
                    assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))
        return took

    seconds(5_000)
    assert seconds(800_000) < 60


def test_shards_draw_their_slots_and_blocks_are_permuted(spark):
    # the sizes and targets of two made-up sources, the second without a name
    sizes = {"a": 400 * BLOCK + 7, None: 90 * BLOCK}
    targets = {"a": 250 * BLOCK + 5, None: 150 * BLOCK}
    rows = [(name, sizes[name], float(targets[name])) for name in sizes]
    slots = draw_slots(spark.createDataFrame(rows, "source string, source_size long, target double"), 8).collect()
    for name in sizes:
        own = sorted((r for r in slots if r.source == name), key=lambda r: (r.turn, r.slot))
        assert sum(r.take for r in own) == targets[name]
        for turn in {r.turn for r in own}:
            blocks = [r.block for r in own if r.turn == turn]
            assert [r.slot for r in own if r.turn == turn] == list(range(len(blocks)))
            assert len(set(blocks)) == len(blocks) and max(blocks) * BLOCK < sizes[name]
            # neighbours differ by many different steps, unlike those of a stride
            steps = {(b - a) % len(blocks) for a, b in zip(blocks, blocks[1:])}
            assert len(steps) > len(blocks) / 3
        # counts scatter as a multinomial draw does: chi-squared, 7 degrees of freedom
        mean = len(own) / 8
        spread = sum((sum(r.shard == s for r in own) - mean) ** 2 / mean for s in range(8))
        assert 0.5 < spread < 25


def test_documents_of_output_shards_make_up_the_mix(spark, tmp_path):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(i * 50)), "ab"[i % 2], i) for i in range(60)]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "doc_id long, text string, source string, shard int").coalesce(1).write.parquet(path)
    documents = spark.read.parquet(path)
    drawn = mix_sources(documents)[1].groupBy("shard").sum("words").collect()
    words = dict.fromkeys((s for s, _ in drawn), 0)
    for row in mixed_documents(documents, "shard").collect():
        words[row.shard] += len(row.text.split())
    assert words == dict(drawn) and len(words) > 8


def test_rows_without_copies_stay_in_order(spark, tmp_path):
    rows = [(i * 37 % 101, " ".join(f"t{i}w{j}" for j in range(20))) for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "t"))
    kept = without_copies(spark.read.parquet(str(tmp_path / "t")))
    assert [r.doc_id for r in kept.collect()] == [i for i, _ in rows]
