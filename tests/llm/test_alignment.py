"""Token alignment against comparing the end offsets of whole texts, over small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from ledgerwise.llm import alignment
from ledgerwise.llm.pieces import MARK, MODEL_FILE

TEXTS = [
    None, "", " ", "  ", "a", " a ", "a  b", "a\n b", "a \n  b\t c ", "\n", "The tokenizers' endings don't agree, 12345!", "<|endoftext|> <s> </s> <unk> <0x41>",
    "Überprüfung naïveté 日本語 🙂🙂 \x00 ​ x  y", f"a{MARK}b and more", f"more {MARK} ", "a᠎ b　 c ﻿ d", "unspaced" * 900, " ".join(["word and Word"] * 3000),
]


def made_up() -> list[str | None]:
    rnd = random.Random(4)
    return TEXTS + ["".join(rnd.choices("aab eé1.\n 日's", k=rnd.randint(1, 60))) for _ in range(300)]


@pytest.mark.parametrize("seed", range(30))
def test_common_ends_are_those_in_both_lists(seed):
    rnd = random.Random(seed)
    span = range(1, rnd.choice([5, 40, 900]))
    a, b = (sorted(x for x in span if rnd.random() < share) for share in (0.97, rnd.choice([0.3, 0.97, 1.0])))
    runs = alignment.common_ends(a, b)
    assert all(a[i : i + n] == b[j : j + n] for i, j, n in runs)
    assert [x for i, _, n in runs for x in a[i : i + n]] == sorted(set(a) & set(b))


def test_one_to_one_stretches_are_jumped():
    class Probed(list):
        """Counts the single tokens that are looked at."""
        looked = 0

        def __getitem__(self, at):
            Probed.looked += isinstance(at, int)
            return super().__getitem__(at)

    ends = list(range(1, 100_000))
    assert alignment.common_ends(Probed(ends), Probed([0, *ends])) == [(0, 1, len(ends))]
    assert Probed.looked < 10


def whole_text_alignment(texts: list[str | None]) -> list[tuple]:
    """The contracted figures, from encoding each text as a whole."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_MODEL_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODEL_FILE))
    *_, bytes_a, bytes_b = alignment.read_tokenizers().load()
    out = []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(bytes_a[i] for i in ids_a) != whole or b"".join(bytes_b[i] for i in ids_b) != whole:
            ids_a, ids_b = [], []
        groups, links, at_a, at_b, i, j = [], [], 0, 0, 0, 0
        while i < len(ids_a) or j < len(ids_b):
            own_a, own_b = [], []
            while not own_a or not own_b or at_a != at_b:
                if at_a <= at_b:
                    own_a.append(ids_a[i]); at_a += len(bytes_a[ids_a[i]]); i += 1
                else:
                    own_b.append(ids_b[j]); at_b += len(bytes_b[ids_b[j]]); j += 1
            groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
            links.append((own_a[-1], own_b[-1]))
        out.append((len(ids_a), len(ids_b), groups, links))
    count = Counter(x for *_, links in out for x in links)
    highest = Counter()
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links), ";".join(groups))
        for n_a, n_b, groups, links in out
    ]


@pytest.mark.parametrize("chunks", [400_000, 50])
def test_documents_equal_a_whole_text_alignment(spark, tmp_path, monkeypatch, chunks):
    monkeypatch.setattr(alignment, "TABLE_CHUNKS", chunks)
    monkeypatch.setattr(alignment, "ROWS", 7)
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string, key string")
    found = alignment.align(docs.repartition(3), alignment.read_tokenizers(), str(tmp_path / "aligned"))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in found.collect()} == dict(enumerate(whole_text_alignment(texts)))


def test_an_empty_table_has_no_alignments(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.align(none, alignment.read_tokenizers(), str(tmp_path / "aligned")).count() == 0
