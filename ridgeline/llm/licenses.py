"""License wording in documents, found by automata made from templates."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.license_templates import OPENINGS, PHRASES, TEMPLATES
from ridgeline.llm.tables import scan

#: Lower case for A-Z; every other ASCII character but a-z and 0-9 parts words.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_PARTS = re.compile(r"<<(beginOptional|endOptional|var;match=\d+)>>|([^\s<]+)")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


class Automaton:
    """Accepts word runs with all mandatory wording of a template, in order.

    State k stands before the template's k-th word. ``skips`` lead past
    optional regions without a word, and a replaceable word takes any.
    """

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, set[int]] = {}
        opened: list[int] = []
        self.mandatory: list[bytes] = []
        for mark, word in _PARTS.findall(template):
            if mark == "beginOptional":
                opened.append(len(self.words))
            elif mark == "endOptional":
                self.skips.setdefault(opened.pop(), set()).add(len(self.words))
            elif mark:
                begin, most = len(self.words), int(mark.partition("=")[2])
                self.words += [None] * most
                for state in range(begin, begin + most):
                    self.skips.setdefault(state, set()).add(begin + most)
            else:
                self.words.append(word.encode())
                if not opened:
                    self.mandatory.append(word.encode())
        starts = self._closed({0})
        self.first = {self.words[s] for s in starts if s < len(self.words)}

    def _closed(self, states: set[int]) -> set[int]:
        found, new = set(states), list(states)
        while new:
            more = self.skips.get(new.pop(), set()) - found
            found |= more
            new += more
        return found

    def match(self, words: list[bytes], begin: int) -> int | None:
        """End of the longest accepted run that starts at ``begin``."""
        states, end = self._closed({0}), None
        for place in range(begin, len(words) + 1):
            if len(self.words) in states:
                end = place
            if place == len(words):
                break
            states = {s + 1 for s in states if s < len(self.words) and self.words[s] in (None, words[place])}
            if not states:
                break
            states = self._closed(states)
        return end


def find_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str],
    templates: Mapping[str, str],
    openings: Mapping[str, str] | None = None,
) -> DataFrame:
    """``documents`` without text, with ``n_words`` and ``places``.

    A place is (label, base, start, stop): the words from ``start`` up to
    ``stop``, counted from 0, that a phrase (base) or template matches. All
    places of phrases are given. Templates match where their first word
    stands, as far as they can, and then go on behind the match. ``openings`` are
    templates that count only where no other template starts. Null and empty
    texts have no words and no places. Other columns stay as they are.
    """
    wanted = [(label, True, Automaton(phrase)) for phrase, label in phrases.items()]
    wanted += [(label, False, Automaton(template)) for label, template in templates.items()]
    begun = [(label, False, Automaton(opening)) for label, opening in (openings or {}).items()]

    def places(words: list[bytes]) -> list[dict]:
        distinct = set(words)
        found = matches(words, distinct, wanted)
        whole = {p["start"] for p in found if not p["base"]}
        return found + [p for p in matches(words, distinct, begun) if p["start"] not in whole]

    def matches(words: list[bytes], distinct: set[bytes], rules: list[tuple[str, bool, Automaton]]) -> list[dict]:
        found = []
        for label, base, automaton in rules:
            if not distinct.issuperset(automaton.mandatory):
                continue
            behind = 0
            for start in (i for i, word in enumerate(words) if word in automaton.first):
                if (base or start >= behind) and (stop := automaton.match(words, start)) is not None:
                    found.append({"label": label, "base": base, "start": start, "stop": stop})
                    behind = stop
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("label", pa.string()), ("base", pa.bool_()), ("start", pa.int64()), ("stop", pa.int64())])
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                counts.append(len(words))
                found.append(places(words))
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(counts, pa.int64()), pa.array(found, pa.list_(place))],
                [*kept.schema.names, "n_words", "places"],
            )

    rest = documents.drop("n_words", "places")
    place = T.StructType().add("label", "string").add("base", "boolean").add("start", "long").add("stop", "long")
    schema = T.StructType([f for f in rest.schema.fields if f.name != "text"])
    schema = schema.add("n_words", "long").add("places", T.ArrayType(place))
    return rest.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document and where their plain phrases stand.

    ``score`` is the largest share of the document's words in one place.
    """
    found = find_licenses(scan(spark, tables_dir, "documents").select("doc_id", "text"), PHRASES, TEMPLATES, OPENINGS)
    base = F.filter("places", lambda p: p["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    longest = F.array_max(F.transform("places", lambda p: p["stop"] - p["start"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(longest / F.col("n_words"), F.lit(0.0)).alias("score"),
    )
