"""Token counts of texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, and the distinct ones of a batch are merged together:
their symbols lie end to end in one array. Each round looks up the rank of every
neighbouring pair, finds the lowest rank of each sequence and applies it in all
sequences at once, until no pair can be merged. What is left are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.wordhash import in_portions
from reelhouse.session import ensure_workers_can_import

#: How byte-level vocabularies cut text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens whose counts a task remembers before it starts anew.
REMEMBERED = 400_000
_NONE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Merges:
    """A vocabulary's merge rules as arrays, in the order of ``pairs`` (left * size + right)."""
    size: int
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    of_byte: np.ndarray
    special: tuple[str, ...]


def read_merges(path: str) -> Merges:
    """The merge rules of a tokenizer JSON file, which must be plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or spec.get("normalizer") or before.get("type") != "ByteLevel"
            or before.get("add_prefix_space") or not before.get("use_regex", True) or model.get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    ids = model["vocab"]
    # byte-level vocabularies write printable bytes as themselves and the others from U+0100 on
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    of_byte = np.array([ids[chr(b if b in shown else next(hidden))] for b in range(256)], np.int64)
    size = max(ids.values()) + 1
    rules = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    pairs = np.array([ids[a] * size + ids[b] for a, b in rules], np.int64)
    order = np.argsort(pairs, kind="stable")
    return Merges(size, pairs[order], order.astype(np.int32), np.array([ids[a + b] for a, b in rules], np.int64)[order],
                  of_byte, tuple(t["content"] for t in spec["added_tokens"]))


def merged_lengths(pieces: list[bytes], rules: Merges) -> np.ndarray:
    """The number of tokens of every piece (none of them empty)."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    out, own = sizes.copy(), np.arange(len(pieces))
    symbols = rules.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    while len(own):
        starts = np.cumsum(sizes) - sizes
        codes = symbols[:-1] * rules.size + symbols[1:]
        at = np.minimum(np.searchsorted(rules.pairs, codes), len(rules.pairs) - 1)
        rank = np.append(np.where(rules.pairs[at] == codes, rules.ranks[at], _NONE), _NONE)
        rank[starts[1:] - 1] = _NONE  # a sequence's last symbol has no right neighbour
        lowest = np.minimum.reduceat(rank, starts)
        hit = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank != _NONE))
        if len(hit) > 1:  # in a run such as a a a, pairs overlap: take every other one
            new = np.append(True, np.diff(hit) != 1)
            hit = hit[(hit - hit[new][np.cumsum(new) - 1]) % 2 == 0]
        symbols[hit] = rules.merged[at[hit]]
        stay = np.repeat(lowest != _NONE, sizes)
        sizes = sizes - np.bincount(np.searchsorted(starts, hit, "right") - 1, minlength=len(sizes))
        out[own] = sizes
        stay[hit + 1] = False
        symbols, sizes, own = symbols[stay], sizes[lowest != _NONE], own[lowest != _NONE]
    return out


def _counter(rules: Merges):
    """A function from texts to token counts that remembers pre-tokens."""
    import regex

    find = regex.compile(SPLIT).findall
    special = regex.compile("|".join(map(regex.escape, sorted(rules.special, key=len, reverse=True)))) if rules.special else None
    known: dict[str, int] = {}

    def count(texts: list[str]) -> Iterator[int]:
        if len(known) > REMEMBERED:
            known.clear()
        found, extra = [], []
        for text in texts:
            parts = special.split(text) if special else [text]
            found.append([piece for part in parts for piece in find(part)] if len(parts) > 1 else find(text))
            extra.append(len(parts) - 1)
        new = list(set().union(*found).difference(known))
        if new:
            known.update(zip(new, merged_lengths([p.encode() for p in new], rules).tolist(), strict=True))
        for pieces, more in zip(found, extra, strict=True):
            yield sum(map(known.__getitem__, pieces)) + more
    return count


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The number of tokens of a text, without any that mark its begin or end.

    ``vocabulary`` is the path of a tokenizer JSON file that this process can read; the
    tasks get its rules with the job. A special token written out in a text counts as
    that one token. Null and empty texts have none. Texts are never cut short.
    """
    ensure_workers_can_import(spark)
    rules = spark.sparkContext.broadcast(read_merges(vocabulary))
    counters = []

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not counters:
            counters.append(_counter(rules.value))
        for batch in batches:
            rows = ((t or "",) for t in batch.to_pylist())
            yield pa.array([n for held in in_portions(rows, lambda r: len(r[0])) for n in counters[0]([t for t, in held])], pa.int64())

    return count(text)
