"""Tokenized corpora as binary files for training loaders.

A corpus is a folder of token files.  Each holds the ids of a run of documents
behind one another, as little-endian 16-bit integers (32-bit for vocabularies
over 65,536), with no separators but the end id.  Behind the ids come two
Elias-Fano sequences, the documents' starts and their doc_ids, then a JSON
footer, its length and a closing mark:

    ids | starts | doc_ids | footer | footer length (4 bytes) | "TOKFILE1"

Spark sorts the documents by doc_id, and each task writes its own files under
names that no other attempt uses.  The table ``manifest`` lists the files of the
attempts that succeeded, with the number of ids before each; others are never
read.  The folder can be any place that pyarrow's file systems and Spark both
reach.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.llm.eliasfano import EliasFano
from tollgate.llm.wordhash import Hashes, gather, slices

MARK = b"TOKFILE1"
#: A file is closed after this many ids, to keep readers' memory bounded.
FILE_IDS = 1 << 26
READ_IDS = 1 << 20

_ASCII = np.array([0x21 <= b <= 0x7E for b in range(256)])
_TWO_BYTES = np.array([0xC3 <= b <= 0xDF for b in range(256)])  # lead bytes of letters; white space has others


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts before single spaces between visible characters.

    A byte-level tokenizer's pre-tokens hold a space only at their beginning,
    so they never reach across such a cut, and each unit can be encoded alone.
    Returns the units' starts (with the end of the data) and each text's first unit.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if len(data) > 2:
        follows = _ASCII[data[2:]] | _TWO_BYTES[data[2:]]
        before = _ASCII[data[:-2]]
        before[1:] |= (data[1:-2] >= 0x80) & _TWO_BYTES[data[:-3]]
        cut[1:-2] |= (data[1:-1] == 0x20) & follows & before
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class _KnownUnits:
    """Ids of units by their hash, in flat arrays; a full one starts again."""

    def __init__(self, most: int = 1_500_000):
        self._most = most
        self._clear()

    def _clear(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._begins, self._sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """The places of those distinct hashes that are not known."""
        if not len(self._hashes):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.flatnonzero(self._hashes[at] != hashes)

    def room(self, more: int) -> bool:
        """Whether ``more`` units still fit; if not, everything is forgotten."""
        if len(self._hashes) + more <= self._most or not len(self._hashes):
            return True
        self._clear()
        return False

    def add(self, hashes: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        begins = np.r_[0, ends[:-1]]
        every = np.r_[self._hashes, hashes]
        order = np.argsort(every, kind="stable")
        self._hashes = every[order]
        self._begins = np.r_[self._begins, begins + len(self._ids)][order]
        self._sizes = np.r_[self._sizes, ends - begins][order]
        self._ids = np.r_[self._ids, ids]

    def get(self, hashes: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence of units, and the number of ids of each."""
        at = np.searchsorted(self._hashes, hashes)[unit]
        return self._ids[gather(self._begins[at], self._sizes[at])], self._sizes[at]


class Encoder:
    """Encodes batches of texts, each distinct unit once.

    Unknown units are encoded many at a time.  The tokens of a byte-level
    vocabulary spell out the text's bytes, so their widths tell where a unit ends.
    """

    #: Bytes of joined units that go to the tokenizer as one text.
    JOINED = 1 << 14

    def __init__(self, definition: str, end_id: int | None):
        self._tokenizer, self._known, self._end = _tokenizer(definition), _KnownUnits(), end_id
        # Only tokenizers that split words like this can encode the units alone.
        kind = json.loads(definition)
        split = kind.get("pre_tokenizer") or {}
        by_bytes = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        spaced = any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in kind["added_tokens"])
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        complete = sum(len(token) == 1 for token in vocabulary) >= 256
        self._in_units = by_bytes and complete and not spaced and not kind.get("normalizer")
        added = {i: len(t.content.encode()) for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        widths = {i: len(token) for token, i in vocabulary.items()} | added
        self._widths = np.zeros(max(widths, default=0) + 1, np.int64)
        self._widths[list(widths)] = list(widths.values())

    def _encode(self, data: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
        """The ids of each text between two edges."""
        texts = [data[a:b].tobytes().decode() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return [np.array(x.ids, np.uint32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        joined, ends = data[gather(starts, ends - starts)], np.cumsum(ends - starts)
        # Units that could merge with the one before, such as the first of a text, begin a new text.
        free, _ = _units(joined, np.array([0, len(joined)]))
        full = ends[np.searchsorted(ends, np.arange(self.JOINED, ends[-1], self.JOINED))]
        edges = np.unique(np.r_[0, full, np.setdiff1d(ends, free), ends[-1]])
        ids = np.concatenate(self._encode(joined, edges))
        self._known.add(hashes, ids, np.searchsorted(np.cumsum(self._widths[ids]), ends) + 1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids of each text."""
        if not len(data):
            ids, lengths = np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        elif self._in_units:
            starts, first = _units(data, offsets)
            hashes, at, unit = np.unique(Hashes(data).of(starts[:-1], starts[1:]), return_index=True, return_inverse=True)
            new = self._known.missing(hashes)
            if not self._known.room(len(new)):
                new = np.arange(len(hashes))
            if len(new):
                self._learn(data, starts[at[new]], starts[at[new] + 1], hashes[new])
            ids, sizes = self._known.get(hashes, unit)
            running = np.r_[0, np.cumsum(sizes)]
            lengths = running[first[1:]] - running[first[:-1]]
        else:
            found = self._encode(data, offsets)
            ids, lengths = np.concatenate(found), np.array([len(x) for x in found], np.int64)
        if self._end is not None:
            ids = np.insert(ids, np.cumsum(lengths), self._end)
            lengths = lengths + 1
        return ids, lengths


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int | None) -> Encoder:
    """A worker's encoder, which keeps the units it knows from one task to the next."""
    return Encoder(definition, end_id)


class _File:
    """One token file being written; ids go out as they come."""

    def __init__(self, folder: str, wide: bool):
        self.name = f"{uuid.uuid4().hex}.tokens"
        system, path = fs.FileSystem.from_uri(folder)
        self._out = system.open_output_stream(f"{path}/{self.name}")
        self._type = "<u4" if wide else "<u2"
        self._lengths: list[np.ndarray] = []
        self._keys: list[int | None] = []
        self.ids = 0

    def add(self, keys: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> None:
        self._out.write(ids.astype(self._type).tobytes())
        self._lengths.append(lengths)
        self._keys += keys
        self.ids += len(ids)

    def close(self) -> dict:
        ends = np.cumsum(np.concatenate(self._lengths))
        keys = np.array([k for k in self._keys if k is not None], np.int64)
        least = int(keys[0]) if len(keys) else 0
        starts = EliasFano.encode(np.r_[0, ends[:-1]]).to_bytes()
        names = EliasFano.encode(keys - least).to_bytes()
        footer = {"ids": self.ids, "type": self._type, "starts": len(starts), "doc_ids": len(names)}
        footer = json.dumps(footer | {"least": least, "unnamed": len(self._keys) - len(keys)}).encode()
        self._out.write(starts + names + footer + struct.pack("<I", len(footer)) + MARK)
        self._out.close()
        return {"file": self.name, "first": self._keys[0], "documents": len(self._keys), "ids": self.ids}


MANIFEST = "file string, part int, nth int, first long, documents long, ids long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Tokenize ``text`` of every row and write token files in ascending ``doc_id`` order.

    ``folder`` must be new.  A null text counts as empty; rows without doc_id
    come first; repeated doc_ids stay, ordered by text.  ``end_id`` is appended
    to each document.  An empty table gives a manifest without files.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, out, done = _encoder(shipped.value, end_id), None, []
        wide = max(_tokenizer(shipped.value).get_vocab_size(), end_id or 0) > 1 << 16
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for row, data, offsets in slices(batch.column(1)):
                out = out or _File(folder, wide)
                out.add(keys[row : row + len(offsets) - 1], *encoder.encode(data, offsets))
                if out.ids >= FILE_IDS:
                    done.append(out.close())
                    out = None
        if out:
            done.append(out.close())
        part = TaskContext.get().partitionId()
        rows = [x | {"part": part, "nth": n} for n, x in enumerate(done)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("file", pa.string()), ("part", pa.int32()), ("nth", pa.int32()), ("first", pa.int64()), ("documents", pa.int64()), ("ids", pa.int64())]
            ))

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    ordered = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/written")
    files = docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/written")
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")


class TokenFile:
    """Random access to one token file."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        self._in = system.open_input_file(inner)
        size = self._in.size()
        length, mark = struct.unpack("<I8s", self._in.read_at(12, size - 12))
        if mark != MARK:
            raise ValueError(f"{path} is not a complete token file")
        about = json.loads(self._in.read_at(length, size - 12 - length))
        self.ids, self._type, self._least, self._unnamed = about["ids"], np.dtype(about["type"]), about["least"], about["unnamed"]
        at = self.ids * self._type.itemsize
        self.starts = EliasFano.from_bytes(self._in.read_at(about["starts"], at))
        self._doc_ids = EliasFano.from_bytes(self._in.read_at(about["doc_ids"], at + about["starts"]))

    def __len__(self) -> int:
        return self.starts.count

    def doc_ids(self) -> list[int | None]:
        return [None] * self._unnamed + (self._doc_ids.decode() + self._least).tolist()

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from one position to another."""
        size = self._type.itemsize
        return np.frombuffer(self._in.read_at((end - start) * size, start * size), self._type)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document, found through the start index alone."""
        return self.read(self.starts.select(i), self.starts.select(i + 1) if i + 1 < len(self) else self.ids)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a corpus: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (binary, little-endian 32-bit)."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(f"{folder}/{entry['file']}")
            edges = np.r_[file.starts.decode(), file.ids]
            keys, first = pa.array(file.doc_ids(), pa.int64()), 0
            while first < len(file):
                last = max(first + 1, int(np.searchsorted(edges, edges[first] + READ_IDS, "right")) - 1)
                ids = file.read(edges[first], edges[last]).astype("<u4")
                cuts = ((edges[first : last + 1] - edges[first]) * 4).astype(np.int32)
                column = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                starts, sizes = edges[first:last] + entry["start"], np.diff(edges[first : last + 1])
                yield pa.RecordBatch.from_arrays(
                    [keys[first:last], pa.array(starts), pa.array(sizes), column],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )
                first = last

    spread = manifest.repartition(max(1, manifest.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
