"""Operators on texts against direct versions over small made-up rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.llm.additive_model import fit
from ridgeline.llm.cross_entropy import score_difference
from ridgeline.llm.license_templates import OPENINGS, TEMPLATES
from ridgeline.llm.licenses import Automaton, find_licenses
from ridgeline.llm.main_text import main_text
from ridgeline.llm.minhash import near_duplicates, without_copies
from ridgeline.llm.mixing import mix_sources, mixed_documents
from ridgeline.llm.piece_scan import Pieces, encode_in_chunks
from ridgeline.llm.sentencepiece_ids import decode, encode, model_bytes
from ridgeline.llm.sharding import contiguous_shards
from ridgeline.llm.tables import file_order

SCHEMA = "doc_id long, text string, source string, size string"
LONG = " ".join(f"w{i % 97}x{i % 89}" for i in range(3000))
# made-up documents with nulls, empty and long texts, copies and a clashing column
ROWS = [
    (1, LONG, "a", "x"),
    (2, LONG, "a", "x"),
    (3, LONG + " more", "b", None),
    (4, None, "b", "y"),
    (5, "", None, "y"),
    (6, "short one", None, "y"),
    (6, "short one", None, "y"),
    (None, "a text without an id", "c", "z"),
    (9, "  white \n space  ", "c", "z"),
]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "t.parquet")
    spark.createDataFrame(ROWS, SCHEMA).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


def test_chunked_pieces_equal_the_library():
    pieces = Pieces(model_bytes())
    for text in ("Hello  world", "aaaaaaaaaaaaaaaaa", "no" * 50, " é漢字🎉\n\tx ", "internationalization of things"):
        for size in (5, 16, 40):
            assert encode_in_chunks(pieces, text, size) == pieces.model.encode(text)


def test_tokens_restore_every_text(documents):
    model = model_bytes()
    rows = decode(encode(documents, model, chunk=500), model, "restored").collect()
    assert Counter(r.restored for r in rows) == Counter(r[1] for r in ROWS)
    library = Pieces(model).model
    assert all(r.token_ids == library.encode(r.text) for r in rows if r.text)


def test_copies_link_and_wordless_texts_do_not(documents):
    rows = near_duplicates(documents, width=2).collect()
    assert len(rows) == len(ROWS)
    components = {(r.doc_id, r.component_id) for r in rows}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (None, None), (9, 9)} == components
    kept = without_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 9]


def test_every_separate_pair_of_near_copies_links(spark):
    # made-up texts, each with one copy that has a last word more
    texts = [" ".join(f"t{i}w{j}" for j in range(60)) for i in range(300)]
    rows = [(2 * i + more, text + " more" * more) for i, text in enumerate(texts) for more in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(600)}


def test_near_copies_equal_brute_force_and_keep_columns_of_any_name(spark):
    # made-up texts: a third are one text, others differ from it or each other by some words
    draw = np.random.default_rng(8)
    bases = [[f"b{b}w{j}" for j in range(30)] for b in range(12)]
    texts = ["the same text for many rows"] * 60
    for i in range(120):
        words = list(bases[i % 12])
        for place in draw.integers(0, 30, draw.integers(0, 4)):
            words[place] = f"new{draw.integers(0, 5)}"
        texts.append(" ".join(words))
    names = ["vertex", "bands", "component", "text_hash", "kept", "copies", "least"]
    rows = [(i, text, *[f"{n}{i}" for n in names]) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(n + ' string' for n in names)}")
    found = near_duplicates(frame, width=2).collect()

    sets = [set(zip(text.split(), text.split()[1:])) for text in texts]
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for a, one in enumerate(sets):
            near = [least[b] for b, two in enumerate(sets) if 100 * len(one & two) >= 80 * len(one | two)]
            least[a] = min(near)
        if least == before:
            break
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(least))
    assert {r.doc_id: tuple(r[n] for n in names[1:]) for r in found} == {r[0]: r[3:] for r in rows}


def test_word_order_tells_target_texts(spark, tmp_path):
    # made-up texts of the same words; target texts have them in one order, all others in the reverse one
    words = [f"word{i}" for i in range(40)]
    draw = np.random.default_rng(6)
    rows = []
    for i in range(80):
        starts = draw.integers(0, 34, 12)
        runs = [words[s : s + 6][:: 1 if i % 2 else -1] for s in starts]
        rows.append((i, " ".join(w for run in runs for w in run)))
    spark.createDataFrame([*rows, (80, None), (81, " ")], "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    target = spark.createDataFrame([(i,) for i in range(1, 40, 2)], "doc_id long")
    found = {r.doc_id: r for r in score_difference(spark.read.parquet(str(tmp_path / "t")), target).collect()}
    assert found[3].n_tokens == 72 and found[80].n_tokens == found[81].n_tokens == 0 and found[81].difference is None
    # also those that the target model has not seen
    like, unlike = ([found[i].difference for i in range(first, 80, 2)] for first in (1, 0))
    assert max(like) + 0.5 < min(unlike)


def test_mix_meets_its_targets(documents):
    placed, pieces = mix_sources(documents)
    targets = {r.source: r.target for r in placed.collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(len((r[1] or "").split()) for r in ROWS))
    taken = pieces.join(placed, ["_file", "_row"]).groupBy("source").agg(F.sum("words").alias("n")).collect()
    assert all(abs(r.n - targets[r.source]) <= 1 for r in taken)
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.n for r in taken)


def test_shards_are_contiguous_and_gapless(documents):
    sized = file_order(documents).withColumn("size", F.coalesce(F.length("text"), F.lit(0)) + 1)
    rows = contiguous_shards(sized, "size", 4).collect()
    assert len(rows) == len(ROWS)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert contiguous_shards(sized.filter("false"), "size", 4).count() == 0


def test_templates_accept_exact_mandatory_wording():
    rule = Automaton("licensed <<beginOptional>>freely<<endOptional>> by <<var;match=2>> today")
    accepts = lambda text: rule.match(text.encode().split(), 0) == len(text.split())
    assert accepts("licensed by today") and accepts("licensed freely by one two today")
    assert not accepts("licensed by one two three today") and not accepts("licensed gladly by today")


def test_license_places(spark):
    rows = [(1, "CC-BY, cc by!"), (2, None), (3, "ccby")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {"cc by": "cc-by"}, {}).collect()
    assert {r.doc_id: (r.n_words, [p.start for p in r.places]) for r in found} == {1: (4, [0, 2]), 2: (0, []), 3: (1, [])}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""


def test_only_whole_license_texts_have_their_label(spark):
    # the third text has a condition more, the last one is made up
    texts = {
        MIT: "mit-text",
        "The MIT text\n" + MIT: "mit-text",
        MIT.replace("\n\nTHE SOFTWARE", "\n\nThe Software shall be used for Good, not Evil.\n\nTHE SOFTWARE"): "mit-opening",
        BSD.format(""): "bsd-2-text",
        BSD.format(THIRD): "bsd-3-text",
        BSD.format("3. Send the author a postcard."): "bsd-opening",
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [p.label for p in r.places] for r in find_licenses(frame, {}, TEMPLATES, OPENINGS).collect()}
    assert found == {i: [label] for i, label in enumerate(texts.values())}


def test_main_text_leaves_page_furniture():
    # a made-up page
    page = (
        "<html><head><title>t</title><script>'</p>'</script></head><body><nav><a href=x>Home</a></nav>"
        "<article><h1>Title</h1><p>One &amp; two<br>three.</p><div class='ad'>Buy</div><p>Four.</p></article>"
        "<div id='comments'><p>Nice article, thank you very much for it.</p></div><footer>(c)</footer></body></html>"
    )
    assert main_text(page) == "Title\nOne & two three.\nFour."
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""


@pytest.mark.parametrize(
    "wrapper", ["div class='content-sidebar-wrap'", "div class='has-sidebar'", "form", "div id='header-and-menu'"]
)
@pytest.mark.parametrize("part", ["main", "article", "div"])
def test_wrappers_of_whole_pages_are_no_furniture(wrapper, part):
    # a made-up page; the comments are longer than its text
    first, second = "The river rose by two metres during the night. " * 3, "By noon the lower bridge was closed to cars. " * 3
    comments = "<div id=comments><article><p>" + "I was there and saw it. " * 40 + "</p></article></div>"
    page = (
        f"<body><{wrapper}><nav><a href=x>Home</a></nav><{part}><p>{first}</p><div class=ad>Buy our new boots now, they are "
        f"very dry</div><p>{second}</p></{part}><div class=sidebar>All about our small town paper since 1950</div>{comments}"
        f"</{wrapper.split()[0]}></body>"
    )
    assert main_text(page) == f"{first.strip()}\n{second.strip()}"


def test_neighbours_decide_on_pages_without_marks():
    # a made-up page; its heading and second paragraph are shorter than its footer lines
    link = lambda text: f"<div><a href=x>{text}</a></div>"
    kept = [
        "Storm damage",
        "The storm tore the roof off the old market hall on Friday and left most of the square under broken tiles.",
        "Nobody was hurt.",
        "The town wants to put up a tent until the hall has a new roof, which the mayor expects to take until spring.",
        "Traders may pay their rent later, and those who lost goods can ask the town office for help from next week on.",
    ]
    footer = "Printed and published by the Small Town Paper Company, 12 Mill Lane, all rights reserved."
    page = link("Home") + link("Local news") + link("Sport") + f"<h1>{kept[0]}</h1>" + "".join(f"<p>{p}</p>" for p in kept[1:])
    page += link("Contact") + link("About us") + f"<div>{footer}</div>" + link("Privacy")
    assert main_text(page).split("\n") == kept


def test_additive_model_learns_an_interaction():
    draw = np.random.default_rng(1)
    rows = draw.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert np.mean((model.score(rows[3000:]) >= 0.5) == labels[3000:]) > 0.9
    assert fit(rows[:0], labels[:0]).score(rows[:2]).tolist() == [0.5, 0.5]
