"""Token-ID files: texts as numbers, in compact binary files that a training job reads back.

A file is a sequence of segments, each followed by a line break. A segment holds whole
documents and starts with six unsigned 32-bit numbers (all numbers are little-endian): the
mark, the documents, the ids, the blocks, the exceptions and the bytes of packed ids. Then come

    document ids (int64 each), ids per document (uint32 each),
    block starts (uint32 each: first byte among the packed ids), minimum (uint32), width (uint8),
    exceptions per block (uint16), packed ids, places of exceptions (uint8), high bits (uint32)

A block is 256 consecutive ids of the segment, the last one filled up. Its minimum is
subtracted, and the lowest ``width`` bits of each difference are packed. The width is enough
for PERCENTILE of a block's ids; what the others have above it stands in the exceptions.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.wordhash import in_portions
from reelhouse.session import ensure_workers_can_import

BLOCK, PERCENTILE = 256, 95
#: Bytes of text for a file and for a segment, and segments after which a file ends in any case.
FILE_BYTES, SEGMENT_BYTES, FILE_SEGMENTS = 32 << 20, 1 << 20, 64
#: Words whose ids a task remembers, in each of two generations.
REMEMBERED = 250_000

_MARK = 0x31464F50
_HEAD = 6
_NONE = -2**63


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each value takes; 0 takes none."""
    return np.frexp(values.astype(np.float64))[1]


def _columns(n_docs: int, n_blocks: int, packed: int, n_exceptions: int) -> list[tuple[str, int]]:
    return [("<i8", n_docs), ("<u4", n_docs), ("<u4", n_blocks), ("<u4", n_blocks), ("u1", n_blocks), ("<u2", n_blocks),
            ("u1", packed), ("u1", n_exceptions), ("<u4", n_exceptions)]


def pack(docs: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment: the ids of ``docs`` end to end, ``sizes`` of them for each."""
    blocks = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1] if len(ids) else 0)).astype(np.int64).reshape(-1, BLOCK)
    least = blocks.min(axis=1) if len(blocks) else np.zeros(0, np.int64)
    above = blocks - least[:, None]
    width = _bits(np.sort(above, axis=1)[:, (BLOCK * PERCENTILE - 1) // 100])
    high = above >> width[:, None]
    at_block, place = np.nonzero(high)
    starts = np.cumsum(width * BLOCK // 8) - width * BLOCK // 8
    packed = np.zeros(int((width * BLOCK // 8).sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        bits = (above[own, :, None] >> np.arange(w) & 1).astype(np.uint8)
        packed[starts[own, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
    values = [docs, sizes, starts, least, width, np.bincount(at_block, minlength=len(blocks)), packed, place, high[at_block, place]]
    head = np.array([_MARK, len(docs), len(ids), len(blocks), len(place), len(packed)], "<u4")
    columns = _columns(len(docs), len(blocks), len(packed), len(place))
    return head.tobytes() + b"".join(v.astype(kind).tobytes() for v, (kind, _) in zip(values, columns, strict=True))


def segments(content: bytes) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The heads and columns of a file's segments."""
    at = 0
    while at < len(content):
        head = np.frombuffer(content, "<u4", _HEAD, at).astype(np.int64)
        if head[0] != _MARK:
            raise ValueError(f"no segment at byte {at}")
        _, n_docs, _, n_blocks, n_exceptions, packed = head.tolist()
        at, columns = at + 4 * _HEAD, []
        for kind, count in _columns(n_docs, n_blocks, packed, n_exceptions):
            columns.append(np.frombuffer(content, kind, count, at))
            at += columns[-1].nbytes
        yield head, columns
        at += 1


def unpack(columns: list[np.ndarray], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (excluded; all by default) of a segment."""
    _, _, starts, least, width, n_exceptions, packed, place, high = columns
    own_exceptions = slice(int(n_exceptions[:first].sum()), int(n_exceptions[:last].sum()))
    starts, least, width, n_exceptions = (c[first:last].astype(np.int64) for c in (starts, least, width, n_exceptions))
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(packed[starts[own, None] + np.arange(w * BLOCK // 8)], axis=1, bitorder="little")
        whole = np.zeros((len(own) * BLOCK, 32), np.uint8)
        whole[:, :w] = bits.reshape(-1, w)
        out[own] = np.packbits(whole, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    block = np.repeat(np.arange(len(starts)), n_exceptions)
    out[block, place[own_exceptions]] |= high[own_exceptions] << width[block].astype(np.uint32)
    return (out + least[:, None].astype(np.uint32)).ravel()


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: chr(b) if b in shown else chr(256 + b - sum(x < b for x in shown)) for b in range(256)}


def encoder(vocabulary: str):
    """A function from a text to its ids as bytes, for the contents of a tokenizer file that
    drops white space. Words are then encoded apart from each other, and their ids remembered.

    Words of Latin letters are one piece for the merge rules if the vocabulary keeps letters
    together in lower case. This is tried out first; such words then skip the search for pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def slowly(texts: list[str]) -> list[list[int]]:
        return [found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)]

    if len({*map(tuple, slowly(["a b", "a \n b", " a\tb "]))}) > 1:
        raise ValueError("the vocabulary has tokens for white space")
    merge, letters = tokenizer.model.tokenize, _byte_letters()

    def quickly(word: str) -> list[int]:
        word = word.lower()
        return [token.id for token in merge(word if word.isascii() else word.encode().decode("latin-1").translate(letters))]

    latin = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(192, 215), *range(216, 247), *range(248, 256)]))
    probes = [*latin, latin, "Words", "\u00e9t\u00e9"]
    plain = re.compile(f"([{latin}]+)([.,;:!?]*)").fullmatch if [*map(quickly, probes)] == slowly(probes) \
        and slowly(["a.", "a,;"]) == [a + b for a, b in zip(slowly(["a", "a"]), slowly([".", ",;"]), strict=True)] else lambda word: None
    marks: dict[str, bytes] = {"": b""}
    known: dict[bytes, bytes] = {}
    older: dict[bytes, bytes] = {}

    def encode(text: bytes) -> bytes:
        nonlocal known, older
        words = text.split()
        if len(known) > REMEMBERED:
            known, older = {}, known
        others = []
        for word in set(words).difference(known):
            if word in older:
                known[word] = older[word]
            elif parts := plain(spelt := word.decode()):
                letters_only, mark = parts.groups()
                if mark not in marks:
                    marks[mark] = array("I", slowly([mark])[0]).tobytes()
                alone = letters_only.lower().encode()  # the word may be known without its mark or capital
                ids = known.get(alone) or older.get(alone) or array("I", quickly(letters_only)).tobytes()
                known[word] = ids + marks[mark]
            else:
                others.append((word, spelt))
        if others:
            for (word, _), ids in zip(others, slowly([spelt for _, spelt in others]), strict=True):
                known[word] = array("I", ids).tobytes()
        return b"".join(map(known.__getitem__, words))
    return encode


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``id_col``.

    ``folder`` is a new one; it gets ``ids`` with the files and ``index``, a table of the ids in
    each file and before it. ``vocabulary`` is the path of a tokenizer JSON file that this
    process can read. Null and empty texts are the end id alone. Ids of documents are integers;
    missing ones come first, and rows with equal ids follow each other in a fixed order.
    Other columns are left out.
    """
    spark = docs.sparkSession
    ensure_workers_can_import(spark)
    with open(vocabulary, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    end, encoders = np.array([end_id], "<u4").tobytes(), []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoders:
            encoders.append(encoder(spec.value))
        rows = ((d, t or b"") for batch in batches
                for d, t in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True))
        for held in in_portions(rows, lambda row: len(row[1]) + 8, SEGMENT_BYTES):
            ids = [encoders[0](text) + end for _, text in held]
            yield pa.RecordBatch.from_arrays([pa.array([pack(
                np.array([d for d, _ in held], np.int64), np.array([len(i) // 4 for i in ids]),
                np.frombuffer(b"".join(ids), "<u4"))], pa.binary())], ["segment"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NONE)).alias("doc"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc", F.xxhash64("text")]
    # the text writer stores bytes as they are, with Spark's protection against half-written files
    rows.repartitionByRange(-(-size // FILE_BYTES) or 1, *order).sortWithinPartitions(*order) \
        .mapInArrow(encode, "segment binary").select(F.col("segment").cast("string").alias("value")) \
        .write.option("maxRecordsPerFile", FILE_SEGMENTS).text(f"{folder}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [sum(int(head[2]) for head, _ in segments(c)) for c in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], ["file", "n_ids"])

    # one row for each file; names hold the part and, where that has several files, their number
    before = Window.orderBy(*(F.regexp_extract("file", p, 1).cast("long") for p in (r"^part-(\d+)", r"-c(\d+)\."))) \
        .rowsBetween(Window.unboundedPreceding, -1)
    _files(spark, folder).mapInArrow(count, "file string, n_ids long") \
        .withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/index")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/ids") \
        .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files: how many ids stand before
    it, how many it has (with the end id), and these as unsigned 32-bit numbers (little-endian)."""
    ensure_workers_can_import(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                start = 0
                for head, columns in segments(content.as_buffer()):
                    sizes = columns[1].astype(np.int64)
                    ends = np.cumsum(sizes)
                    ids = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(
                        np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(unpack(columns)[:head[2]].tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file] * len(sizes)), pa.array(columns[0]), pa.array(start + ends - sizes), pa.array(sizes), ids],
                        ["file", "doc_id", "start", "n_tokens", "ids"])
                    start += int(head[2])

    index = spark.read.parquet(f"{folder}/index").select("file", "first_id")
    return _files(spark, folder).mapInArrow(read, "file string, doc_id long, start long, n_tokens long, ids binary") \
        .join(index, "file").select(F.nullif("doc_id", F.lit(_NONE)).alias("doc_id"),
                                    (F.col("first_id") + F.col("start")).alias("start"), "n_tokens", "ids")
