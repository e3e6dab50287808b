"""Licence notices in texts, found through an index of their rarest words.

Each notice is indexed by its rarest words, as counted over all documents, with their
places in the notice. A text's words are looked up there. Every hit proposes a place
where the notice would start, and hits that propose the same place support each
other. Only such places are compared with the notice word by word. A notice may be
altered a little, but its key phrases must stand verbatim.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.wordhash import PLAIN_WORDS
from reelhouse.session import ensure_workers_can_import


@dataclass(frozen=True)
class Notice:
    """A label and its text. Without key phrases, the text must stand word for word."""
    label: str
    text: str
    phrases: tuple[str, ...] = ()


#: Names of licences; each place where one stands counts.
NAMES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
#: Common notices, which also tell a licence's version or terms.
NOTICES = (
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("gnu general public license", "version 3")),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("gnu general public license", "version 2")),
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2 0")),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc 4 0",)),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", ("cc by sa 4 0",)),
    Notice("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software"
                         " and associated documentation files", ("permission is hereby granted free of charge",)),
    Notice("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted"
                         " provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
)
#: Indexed words of a notice, and the share of its words that must agree.
RARE_WORDS, LEAST_SHARE = 4, 0.75

_MATCHES = "array<struct<label:string,exact:boolean,start:long,score:double>>"


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN_WORDS).split()


def _frequencies(texts: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many texts each word of the notices stands; one row per word and task is moved."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(vocabulary.intersection(_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
    rows = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


class NoticeIndex:
    """Postings of rare words: the notice and the word's place in it."""

    def __init__(self, notices: Sequence[Notice], frequency: dict[bytes, int]):
        self.labels = [n.label for n in notices]
        self.texts = [_words(n.text.encode()) for n in notices]
        self.phrases = [[_words(p.encode()) for p in n.phrases] for n in notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for k, text in enumerate(self.texts):
            places = sorted(range(len(text)), key=lambda i, text=text: (frequency.get(text[i], 0), text[i], i))[:RARE_WORDS]
            self.needed.append(len(places) if not self.phrases[k] else -(-len(places) // 2))
            for i in places:
                self.postings[text[i]].append((k, i))

    def matches(self, words: list[bytes]) -> list[dict]:
        support: Counter[tuple[int, int]] = Counter()
        for place, word in enumerate(words):
            if word in self.postings:
                support.update((k, place - i) for k, i in self.postings[word])
        found, best = [], {}
        for (k, start), votes in support.items():
            if start < 0 or votes < self.needed[k]:
                continue
            text = self.texts[k]
            here = words[start:start + len(text)]
            if not self.phrases[k]:
                if here == text:
                    found.append({"label": self.labels[k], "exact": True, "start": start, "score": 1.0})
                continue
            score = sum(a == b for a, b in zip(here, text, strict=False)) / len(text)
            if score >= LEAST_SHARE and score > best.get(k, (0.0, 0))[0] and all(
                    any(here[i:i + len(p)] == p for i in range(len(here))) for p in self.phrases[k]):
                best[k] = score, start
        found += [{"label": self.labels[k], "exact": False, "start": start, "score": score} for k, (score, start) in best.items()]
        return sorted(found, key=lambda m: (m["start"], m["label"]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  names: Sequence[Notice] = NAMES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``(<id_col>, n_words, matches)`` for every row; other columns are left out.

    ``matches`` holds, in order of their first words (from 0), each place of a name
    (``exact``) and the best place of each notice, with the share of its words that agree.
    Words are runs of letters, digits and non-ASCII characters, without regard to the
    case of A-Z. Null and empty texts have no words and no matches.
    """
    ensure_workers_can_import(docs.sparkSession)
    every = [*names, *notices]
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = frozenset(w for n in every for w in _words(n.text.encode()))
    index = NoticeIndex(every, _frequencies(own.select("text"), vocabulary))

    @F.arrow_udf(f"struct<n:long,matches:{_MATCHES}>")
    def scan(texts: pa.Array) -> pa.Array:
        words = (_words(t) for t in texts.cast(pa.binary()).to_pylist())
        n, found = zip(*((len(w), index.matches(w)) for w in words), strict=True)
        kind = pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("start", pa.int64()), ("score", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(found, pa.list_(kind))], ["n", "matches"])

    return own.select("id", scan("text").alias("scan")) \
        .select(F.col("id").alias(id_col), F.col("scan.n").alias("n_words"), F.col("scan.matches").alias("matches"))
