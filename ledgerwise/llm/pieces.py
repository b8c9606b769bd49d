"""SentencePiece encoding and decoding through a table of distinct chunks.

In the models this module accepts, no piece holds a white-space marker after another
character, so merges never cross from one marked word into the next. Each distinct chunk (a
run of markers and the word behind it) is then segmented once per task, and a text's ids
are its chunks' ids in order of position. The table is emptied when it is full, and long
chunks are never kept, so memory does not grow with the text.

Defined results: a NULL text is encoded as an empty one (the begin and end ids alone);
an empty table gives an empty result; columns other than the key and the text are ignored.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

MARK = "▁"
TABLE_CHUNKS = 700_000
LONG_CHUNK = 200
MODEL_FILE = "piece_bpe_32k.model"

_CHUNK = re.compile(f"[ {MARK}]+[^ {MARK}]*")


class ChunkTable:
    """The ids and the decoded text of each distinct chunk."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        crossing = [i for i in range(len(self.model)) if MARK in self.model.id_to_piece(i).lstrip(MARK)]
        if crossing:
            raise ValueError(f"pieces cross white-space markers, first id {crossing[0]}: encode whole texts instead")
        self.guard = self.model.encode("a")
        self.ids: dict[str, bytes] = {}
        self.text: dict[str, str] = {}

    def add(self, chunks: set[str]) -> None:
        """Segment the chunks that the table lacks."""
        new = [c for c in chunks if c not in self.ids]
        if not new:
            return
        # The library puts a marker before every text; the chunk's own first marker gives way to it.
        ids = self.model.encode([c[1:] for c in new], num_threads=1)
        if " " in chunks or MARK in chunks:
            ids = [i or [self.model.piece_to_id(MARK)] for i in ids]
        self.ids.update(zip(new, [array("I", i).tobytes() for i in ids]))
        self.text.update(zip(new, [t[1:] for t in self.model.decode([self.guard + i for i in ids], num_threads=1)]))

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """The packed ids of each text, and what they decode to."""
        split = [_CHUNK.findall(" " + t) if t else [] for t in texts]
        chunks = set().union(*split)
        if len(self.ids) + len(chunks) > TABLE_CHUNKS:
            self.ids.clear()
            self.text.clear()
        self.add(chunks)
        ids, text = self.ids.__getitem__, self.text.__getitem__
        out = [(b"".join(map(ids, c)), "".join(map(text, c))[1:]) for c in split]
        for c in chunks:
            if len(c) > LONG_CHUNK:
                del self.ids[c], self.text[c]
        return out


def encode(docs: DataFrame, model_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's ``ids`` and the ``decoded`` text they stand for.

    ``ids`` holds unsigned 32-bit little-endian integers, begin and end ids included, as
    training loaders map them. ``model_path`` is a file on the machine that starts the job.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    fields = docs.select(key, text).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        begin, end = (i.to_bytes(4, "little") for i in (table.model.bos_id(), table.model.eos_id()))
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = table.encode(part.column(1).to_pylist())
                ids = pa.array([begin + r[0] + end for r in rows], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array([r[1] for r in rows], pa.string())], [key, "ids", "decoded"]
                )

    return docs.select(key, text).mapInArrow(run, f"`{key}` {fields[0].dataType.simpleString()}, ids binary, decoded string")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
