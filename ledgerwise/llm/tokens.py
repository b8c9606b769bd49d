"""Token counts under a unigram model, with one forward pass per shared word prefix.

A text's pre-tokens are its words, each behind a space marker. A word's best segmentation
maximises the sum of its pieces' log probabilities, found by dynamic programming from left
to right. The scores up to a character depend only on the characters before it, so the
distinct words of a batch are put in a trie and every shared prefix is scored once. Words
in sorted order are the trie's depth-first walk: the path from the root is a stack, and a
word's token count is read at its last node.

The vocabulary is a published tokenizer's. Its pieces are stored by rank, not probability,
so probabilities follow Zipf's law over the ranks. Characters without a piece cost one
token per UTF-8 byte.

Defined results: NULL and blank texts have no words and no tokens; an empty table gives an
empty result; repeated rows are counted each for itself; further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

MARK = "▁"
TABLE_WORDS = 500_000
BYTE_SCORE = -20.0


def vocabulary(model_path: str) -> dict[str, float]:
    """Piece to log probability, for the ordinary pieces of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(len(model))
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(r) - norm for r, p in enumerate(pieces, 1)}


def count_pieces(words: Iterable[str], pieces: dict[str, float]) -> dict[str, int]:
    """The number of tokens in the best segmentation of each distinct word.

    Ties in score go to the segmentation with the longer last piece.
    """
    longest = max(map(len, pieces), default=0)
    find = pieces.get
    counts: dict[str, int] = {}
    path, score, tokens = "", [0.0], [0]
    for word in sorted(words):
        shared = 0
        for a, b in zip(path, word):
            if a != b:
                break
            shared += 1
        del score[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            best, n = score[end - 1] + size * BYTE_SCORE, tokens[end - 1] + size
            for start in range(max(0, end - longest), end):
                own = find(word[start:end])
                if own is not None and score[start] + own > best:
                    best, n = score[start] + own, tokens[start] + 1
            score.append(best)
            tokens.append(n)
        counts[word] = tokens[-1]
        path = word
    return counts


def token_counts(docs: DataFrame, pieces: dict[str, float], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document, its words (``n_words``) and their tokens (``n_tokens``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                split = [[MARK + w for w in (t or "").split()] for t in part.column(1).to_pylist()]
                words = set().union(*split)
                if len(counts) + len(words) > TABLE_WORDS:
                    counts.clear()
                counts.update(count_pieces(words - counts.keys(), pieces))
                n = [sum(map(counts.__getitem__, s)) for s in split]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, split), pa.int64()), pa.array(n, pa.int64())], [key, "n_words", "n_tokens"]
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_words long, n_tokens long")
