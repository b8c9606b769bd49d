"""Aligning the tokens of two tokenizers over the same texts.

A is a byte-level BPE model, stored as the ``tokenizers`` library does, B a SentencePiece model with
byte fallback. Both encode a text with a space before it. Byte offsets where a token of A and one of
B both end cut the tokens into groups, and the last tokens of a group are linked.

The aligner walks the two arrays of end offsets along a diagonal: while tokens match one to
one, their indexes differ by a constant shift, and exponential probing compares ever longer
slices at that shift to jump the whole stretch. An irregular group is resolved token by token,
and its lengths give the new shift.

Neither tokenizer merges across a space that follows a visible character, so texts are cut there
and each distinct chunk is encoded and aligned once per task. The table of chunks is emptied when
it is full, by number or by characters.

Of two linked tokens, one's bytes end with the other's. The vocabularies therefore bound the
pairs that can ever be linked (``link_table``), and with them the corpus-wide counts that the
driver and the tasks hold, whatever the size of the corpus.

Defined results: a text has no tokens if it is NULL or empty, or if the bytes of its tokens are not
those of the text with its space. A always keeps them, but B loses white-space markers in a text.
Strings of special tokens are plain text. Repeated rows are aligned and counted one by one;
further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.pieces import MARK
from ledgerwise.llm.text import flat_ranges

TABLE_CHUNKS = 250_000
TABLE_CHARACTERS = 8_000_000
ROWS = 256
BYTE_MODEL_FILE = "byte_bpe_50k.json"

#: Before a space whose predecessor is visible: not white space, a marker or a character of no width.
_MARKS = f"{MARK}\u180e\u200b\ufeff"
_CUT = re.compile(f"(?<=[^\\s{_MARKS}])(?= )")
_RUNS = re.compile(f"[\\s{_MARKS}] ")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
#: How byte-level BPE cuts a text before it merges: endings, words, numbers, signs and white space.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Where two rising lists of end offsets agree, as runs (i, j, n): a[i:i + n] equals b[j:j + n].

    Runs come in order and cover every offset that is in both lists.
    """
    runs = []
    i = j = 0
    while i < len(a) and j < len(b):
        if a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
            continue
        n, step = 1, 2
        # Double the step while the whole slice agrees, then halve it to find the end of the stretch.
        while (part := a[i + n : i + n + step]) and part == b[j + n : j + n + step]:
            n, step = n + len(part), 2 * step
        while step := step // 2:
            if len(part := a[i + n : i + n + step]) == step and part == b[j + n : j + n + step]:
                n += step
        runs.append((i, j, n))
        i, j = i + n, j + n
    return runs


def _byte_characters() -> dict[str, int]:
    """Byte-level BPE writes each byte as one character: printable ones as themselves, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


@dataclass(frozen=True)
class TokenizerPair:
    """The two models as they are stored, so that tasks can load them."""

    byte_model: str
    piece_model: bytes

    def load(self):
        """Both tokenizers, and the bytes of each of their ids."""
        import sentencepiece
        import tiktoken

        model, byte = json.loads(self.byte_model)["model"], _byte_characters()
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        vocabulary = sorted(model["vocab"], key=model["vocab"].get)
        known = vocabulary[: len(byte) + len(merged)]
        if known[len(byte) :] != merged or any(model["vocab"][t] != i for i, t in enumerate(known)):
            raise ValueError("the byte-level model's ids are not in the order of its merges")
        bytes_a = [bytes(byte[c] for c in token) for token in known]
        a = tiktoken.Encoding("A", pat_str=_WORDS, mergeable_ranks={t: i for i, t in enumerate(bytes_a)}, special_tokens={})
        b = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        pieces = [b.id_to_piece(i) for i in range(len(b))]
        raw = [_BYTE_PIECE.fullmatch(p) if b.is_byte(i) else None for i, p in enumerate(pieces)]
        bytes_b = [bytes([int(r[1], 16)]) if r else p.replace(MARK, " ").encode() for r, p in zip(raw, pieces)]
        return a, b, bytes_a, bytes_b


def read_tokenizers(folder: str | None = None) -> TokenizerPair:
    """The models in a folder on the machine that starts the job, by default the one that TOKENIZER_DIR names."""
    from ledgerwise.llm.pieces import MODEL_FILE

    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_MODEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, MODEL_FILE), "rb") as b:
        return TokenizerPair(a.read(), b.read())


def link_table(bytes_a: list[bytes], bytes_b: list[bytes]) -> np.ndarray:
    """All pairs of ids that can be linked, as a * len(bytes_b) + b in rising order."""
    found = set()
    for longer, shorter, code in (
        (bytes_a, bytes_b, lambda long, short: long * len(bytes_b) + short),
        (bytes_b, bytes_a, lambda long, short: short * len(bytes_b) + long),
    ):
        by_bytes: dict[bytes, list[int]] = {}
        for i, token in enumerate(shorter):
            by_bytes.setdefault(token, []).append(i)
        for i, token in enumerate(longer):
            for at in range(len(token)):
                found.update(code(i, j) for j in by_bytes.get(token[at:], ()))
    return np.array(sorted(found), np.int64)


class ChunkTable:
    """Tokens, groups and links of up to ``capacity`` distinct chunks."""

    def __init__(self, pair: TokenizerPair, links: np.ndarray, capacity: int = TABLE_CHUNKS):
        self.capacity = capacity
        self.a, self.b, self.bytes_a, self.bytes_b = pair.load()
        self.length_a, self.length_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        # Each id as text, with the sign that follows it inside a group or at its end.
        signs = ((self.bytes_a, ","), (self.bytes_a, "|"), (self.bytes_b, ","), (self.bytes_b, ";"))
        self.text = np.array([f"{i}{sign}" for known, sign in signs for i in range(len(known))], object)
        self.marker = self.b.piece_to_id(MARK)
        self.pairs = links
        self.clear()

    def clear(self) -> None:
        self.row: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str] = []
        #: Per chunk: tokens of A, tokens of B, groups, and whether either tokenizer changes its bytes.
        self.sizes = np.zeros((0, 4), np.int64)
        self.links = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)

    def add(self, chunks: set[str]) -> None:
        """Encode and align the chunks that the table lacks, end to end as one text."""
        new = [c for c in chunks if c not in self.row]
        if not new:
            return
        # End to end, chunks give the same tokens as alone, but for those that end in white space.
        late = {c for c in new if c[-1].isspace() or c[-1] in _MARKS}
        new = [c for c in new if c not in late] + list(late)
        closed = len(new) - len(late)
        flat_a = np.concatenate([self.a.encode_to_numpy(c, disallowed_special=()) for c in ("".join(new[:closed]), *new[closed:])]).astype(np.int64)
        raw = list(map(str.encode, new))
        n_a = np.diff(np.searchsorted(self.length_a[flat_a].cumsum(), np.cumsum(list(map(len, raw)))), prepend=-1)
        # The library puts a marker before every text; the chunk's own first space gives way to it.
        ids_b = [i or [self.marker] for i in self.b.encode([c[1:] for c in new], num_threads=1)]
        n_b = np.fromiter(map(len, ids_b), np.int64, len(new))
        flat_b = np.fromiter(chain.from_iterable(ids_b), np.int64, n_b.sum())
        changed = self._changed(raw, flat_b, n_b)
        if changed.any():
            flat_a, flat_b = flat_a[~np.repeat(changed, n_a)], flat_b[~np.repeat(changed, n_b)]
            n_a, n_b = np.where(changed, 0, n_a), np.where(changed, 0, n_b)
        runs = common_ends(self.length_a[flat_a].cumsum().tolist(), self.length_b[flat_b].cumsum().tolist())
        i, j, n = np.array(runs, np.int64).reshape(-1, 3).T
        end_a, end_b = flat_ranges(i, n), flat_ranges(j, n)

        last = np.searchsorted(end_a, n_a.cumsum())
        links = np.searchsorted(self.pairs, flat_a[end_a] * len(self.bytes_b) + flat_b[end_b])
        texts = self._group_texts(flat_a, flat_b, end_a, end_b)
        ends = (n_a + n_b).cumsum().tolist()
        self.row.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.characters += sum(map(len, new))
        self.groups += ["".join(texts[p:q]) for p, q in zip([0, *ends], ends)]
        self.sizes = np.concatenate((self.sizes, np.column_stack((n_a, n_b, np.diff(last, prepend=0), changed))))
        self.links = np.concatenate((self.links, links.astype(np.int32)))
        self.first = np.append(self.first, self.first[-1] + last)

    def _changed(self, raw: list[bytes], ids: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Which chunks' bytes are not those of their tokens of B."""
        tokens, ends = list(map(self.bytes_b.__getitem__, ids.tolist())), n.cumsum()
        sizes = np.diff(self.length_b[ids].cumsum()[ends - 1], prepend=0)
        if np.array_equal(sizes, list(map(len, raw))) and b"".join(tokens) == b"".join(raw):
            return np.zeros(len(raw), bool)
        stops = ends.tolist()
        return np.array([b"".join(tokens[p:q]) != c for c, p, q in zip(raw, [0, *stops], stops)])

    def _group_texts(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> list[str]:
        """All tokens as text, in groups: those of A, then those of B."""
        own_a, own_b = (np.repeat(np.arange(len(e)), np.diff(e, prepend=-1)) for e in (end_a, end_b))
        at_a, at_b = np.arange(len(a)), np.arange(len(b))
        order = np.empty(len(a) + len(b), np.int64)
        order[at_a + np.append(0, end_b + 1)[own_a]] = a + len(self.bytes_a) * (at_a == end_a[own_a])
        order[at_b + end_a[own_b] + 1] = 2 * len(self.bytes_a) + b + len(self.bytes_b) * (at_b == end_b[own_b])
        return self.text[order].tolist()

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[bytes]]:
        """Per text its tokens of A, tokens of B and groups, the groups as text, and its packed links."""
        split = [self._chunks(" " + t) if t else [] for t in texts]
        chunks = set().union(*split)
        if len(self.row) + len(chunks) > self.capacity or self.characters > TABLE_CHARACTERS:
            self.clear()
        self.add(chunks)
        rows = [list(map(self.row.__getitem__, c)) for c in split]
        at = np.concatenate([np.array(r, np.int64) for r in rows])
        first = np.append(0, np.cumsum([len(r) for r in rows]))
        total = np.concatenate((np.zeros((1, 4), np.int64), self.sizes[at].cumsum(axis=0)))
        sizes = total[first[1:]] - total[first[:-1]]
        good = sizes[:, 3] == 0
        sizes *= good[:, None]
        n_links = np.diff(self.first)[at]
        links = self.links[flat_ranges(self.first[at], n_links)]
        ends = np.append(0, np.cumsum(n_links))[first].tolist()
        groups = ["".join(map(self.groups.__getitem__, r))[:-1] if g else "" for r, g in zip(rows, good.tolist())]
        packed = [links[p:q].tobytes() if g else b"" for p, q, g in zip(ends, ends[1:], good.tolist())]
        return sizes[:, :3], groups, packed

    @staticmethod
    def _chunks(text: str) -> list[str]:
        if _RUNS.search(text):
            return _CUT.split(text)
        return [" " + c for c in text.split(" ")[1:]]


def _aligned(docs: DataFrame, pair: TokenizerPair, links: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(pair, links, TABLE_CHUNKS)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                sizes, groups, packed = table.align(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, sizes.T), pa.array(groups, pa.string()), pa.array(packed, pa.binary())],
                    ["key", "n_a", "n_b", "n_groups", "groups", "links"],
                )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, n_a long, n_b long, n_groups long, groups string, links binary")


def _link_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each pair of the link table is linked in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                np.add.at(n, np.frombuffer(packed, np.int32), 1)
        linked = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(linked), pa.array(n[linked])], ["link", "n"])

    found = aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["link"]] = found["n"]
    return counts


def align(docs: DataFrame, pair: TokenizerPair, out: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's numbers of tokens, groups and links, and its ``groups`` as ``a1,a2|b1;a3|b2,b3``.

    ``count_sum`` adds up how often the corpus links the pair of each of the document's links, and
    ``n_best`` counts those whose pair is the most frequent one of its B token, ties included.
    The alignments are written to the new folder ``out``, which the result reads.
    """
    *_, bytes_a, bytes_b = pair.load()
    links = link_table(bytes_a, bytes_b)
    spark = docs.sparkSession
    aligned = _aligned(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), pair, links)
    aligned.write.option("compression", "zstd").parquet(out)
    stored = spark.read.schema(aligned.schema).parquet(out)

    counts = _link_counts(stored, len(links))
    highest = np.zeros(len(bytes_b), np.int64)
    np.maximum.at(highest, links % len(bytes_b), counts)
    best = counts == highest[links % len(bytes_b)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(p, np.int32) for p in batch.column(5).to_pylist()]
            figures = [[len(x) for x in own], [int(best[x].sum()) for x in own], [int(counts[x].sum()) for x in own]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *(pa.array(f, pa.int64()) for f in figures)],
                [key, "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return stored.mapInArrow(
        run, f"`{key}` {kind}, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long"
    )
