"""Corpus operators against plain Python versions, over small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerwise.llm import decontaminate, language, lines, pages, pieces, quality, shards, similar, substrings, tokens
from ledgerwise.sources import files
from ledgerwise.sources.snapshot import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, key string, n_words string"


def made_up(seed: int = 1, size: int = 60) -> list[str | None]:
    """Invented texts with copies, near copies, shared passages, blanks and one long text."""
    rnd = random.Random(seed)
    names = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(rnd.choice(names) for _ in range(n))
    passage = text(30)
    out: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", text(8000)]
    while len(out) < size:
        base = text(rnd.randint(20, 90)).split()
        near = list(base)
        near[rnd.randrange(len(near))] = "changed"
        out += [" ".join(base), " ".join(near), "\n".join([text(12), passage, text(9)])]
        if rnd.random() < 0.4:
            out.append(" ".join(base))
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def linked_groups(sets: dict) -> dict:
    """Each key's smallest reachable key, by comparing all pairs."""
    group = {k: k for k in sets}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_quality_measures_match_a_word_by_word_count(docs, texts, none):
    got = by_id(quality.ledger(docs), "n_words", "word_chars", "n_repeat_words", "n_dup_lines")
    for i, text in texts.items():
        words = WORD.findall(text or "")
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = {g for g in grams if grams.count(g) > 1} if len(words) < 500 else None
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got[i][:2] == (len(words), sum(map(len, words)))
        assert got[i][3] == len(full) - len(set(full))
        if seen is not None:
            assert got[i][2] == len({k + j for k, g in enumerate(grams) if g in seen for j in range(3)})
    assert quality.ledger(none).count() == 0


def test_policies_and_ablations_read_the_bits(spark):
    judged = spark.createDataFrame([(0,), (1,), (3,), (8,), (8,)], "failed_rules long")
    assert judged.where(quality.passes("2025-base")).count() == 3
    got = {r["rule"]: (r["rejected"], r["rejected_alone"]) for r in quality.ablations(judged, "2025-prose").collect()}
    assert (got["too_few_words"], got["repeated_phrases"], got["symbols"]) == ((2, 1), (1, 0), (2, 2))


def test_near_duplicate_groups_match_all_pairs(docs, texts, none):
    found = similar.groups(docs.select(F.col("doc_id").alias("key"), "text"))
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = linked_groups(sets)
    assert {r["key"]: (r["n"], r["group"]) for r in found.collect()} == {i: (len(sets[i]), group[i]) for i in texts}
    assert similar.groups(none.select(F.col("doc_id").alias("key"), "text")).count() == 0


def stored_plans(module, monkeypatch) -> list[str]:
    """The plans of the tables that a module stores from now on."""
    plans: list[str] = []
    store = module.Scratch.store

    def noted(self, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(self, df, *args, **kwargs)

    monkeypatch.setattr(module.Scratch, "store", noted)
    return plans


def stored_columns(module, monkeypatch) -> dict[str, set[str]]:
    """The columns of the tables that a module stores from now on, by folder."""
    columns: dict[str, set[str]] = defaultdict(set)
    store = module.Scratch.store
    monkeypatch.setattr(module.Scratch, "store", lambda self, df: columns[self.folder].update(df.columns) or store(self, df))
    return columns


def test_shingles_are_shuffled_once_to_find_the_shared_ones(docs, monkeypatch):
    plans = stored_plans(similar, monkeypatch)
    similar.groups(docs.select(F.col("doc_id").alias("key"), "text"))
    assert plans[1].count("hashpartitioning(token#") == 1


def test_shuffle_files_go_after_each_step(spark, docs):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        files = manager.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    with files.Scratch(spark, work_dir(spark, "test")) as scratch:
        assert scratch.store(docs.groupBy("text").count()).count() > 0
        until = time.monotonic() + 10
        while (left := shuffled() - before) and time.monotonic() < until:
            time.sleep(0.2)
    assert not left


def test_all_entries_go_before_texts_are_compared(docs, monkeypatch):
    open_, at_comparison = [], []
    enter, leave, measure = similar.Scratch.__enter__, similar.Scratch.__exit__, similar._distances
    monkeypatch.setattr(similar.Scratch, "__enter__", lambda self: open_.append(self.folder) or enter(self))
    monkeypatch.setattr(similar.Scratch, "__exit__", lambda self, *e: open_.remove(self.folder) or leave(self, *e))
    monkeypatch.setattr(similar, "_distances", lambda *a: at_comparison.append(list(open_)) or measure(*a))
    stored = stored_columns(similar, monkeypatch)
    similar.groups(docs.select(F.col("doc_id").alias("key"), "text"))
    assert at_comparison and not any("prefix" in stored[folder] for still in at_comparison for folder in still)


def test_copies_are_entered_once(spark):
    # Made up for this test.
    data = spark.createDataFrame([(i, "one two three four five six") for i in range(50)], "key long, text string").coalesce(1)
    rows = similar._points(data).collect()
    assert len({r["point"] for r in rows}) == 1 and sum(len(r["prefix"]) > 0 for r in rows) == 1


def linked_to_earlier(sets: dict) -> set:
    """The keys whose set is linked to that of a smaller key, by comparing all pairs."""
    keys = sorted(k for k in sets if sets[k])
    return {a for i, a in enumerate(keys) if any(100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) for b in keys[:i])}


def test_a_repeated_row_stays_once(spark):
    # Made up for this test.
    rows = [(1, "one two three"), (1, "one two three"), (2, "four"), (3, "four"), (None, "five"), (None, "five")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "five"), (0, "five"), (1, "one two three"), (2, "four")]


@pytest.mark.parametrize("leads", [1, 4])
def test_later_matching_lines_go(docs, texts, monkeypatch, leads):
    monkeypatch.setattr(similar, "LEADS", leads)
    sets = {
        (i, n): shingle_set(line)
        for i, t in texts.items() for n, line in enumerate((t or "").split("\n"))
    }
    later = linked_to_earlier(sets)
    want = {
        i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in later) for i, t in texts.items()
    }
    assert by_id(lines.remove_later_matches(docs), "text") == {i: (t,) for i, t in want.items()}


def most_joined(df) -> int:
    """The most rows that a join of the table makes."""
    df.collect()
    todo, most = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if "Join" in kind:
            most = max(most, node.metrics().apply("numOutputRows").value())
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return most


def test_variants_of_a_line_are_not_joined_in_pairs(spark, monkeypatch):
    # Made up for this test: each line has one other word changed, which is too much for a link.
    rows = [(i, " ".join(f"new{i}" if k == 5 + i % 30 else f"w{k}" for k in range(40))) for i in range(60)]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    measure, joined = similar._distances, []

    def noted(pairs, texts):
        joined.append(most_joined(pairs))
        return measure(pairs, texts)

    monkeypatch.setattr(similar, "_distances", noted)
    assert {n for (n,) in by_id(lines.remove_later_matches(data), "removed_lines").values()} == {0}
    assert len(joined) == 2 and max(joined) <= 2 * len(rows)


def test_lines_are_not_sorted_to_find_those_to_compare(docs, monkeypatch):
    plans = stored_plans(similar, monkeypatch)
    lines.remove_later_matches(docs)
    assert sum("ShuffledHashJoin" in p for p in plans) == 1


def test_lines_stay_if_only_a_later_one_is_similar(spark):
    word = [f"w{i}" for i in range(40)]
    # The first two are unlike, but the third is similar to both; then a chain whose ends are unlike.
    rows = [(1, word[:9]), (2, word[1:10]), (3, word[:10]), *[(i, word[20 - i : 40 - i]) for i in (4, 8, 6, 5, 7, 12)]]
    data = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    later = linked_to_earlier({i: shingle_set(" ".join(w)) for i, w in rows})
    assert 2 not in later and 3 in later
    assert {i for i, (n,) in by_id(lines.remove_later_matches(data), "removed_lines").items() if n} == later


def test_short_lines_go_when_repeated(spark):
    # Made up for this test.
    rows = [(1, "News\nAll rights reserved.\n\nOne line."), (2, "all  rights reserved.\n\nAll rights\nNews"), (3, "News")]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    assert by_id(lines.remove_later_matches(data), "text", "removed_lines") == {1: (rows[0][1], 0), 2: ("\nAll rights", 2), 3: ("", 1)}


@pytest.mark.parametrize("hot", [1, 5000])
def test_passages_of_earlier_documents_go(docs, texts, monkeypatch, hot):
    monkeypatch.setattr(substrings, "HOT", hot)
    first: dict[tuple, int] = {}
    want = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if first.get(w, i) < i for j in range(13)}
        for w in windows:
            first.setdefault(w, i)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert by_id(substrings.remove_repeats(docs), "n_words", "n_removed", "kept") == want


def test_anchors_and_texts_are_shuffled_in_separate_steps(docs, monkeypatch):
    plans = stored_plans(substrings, monkeypatch)
    substrings.remove_repeats(docs)
    assert ["hashpartitioning(anchor#" in p for p in plans[:2]] == [True, False]


def test_benchmark_windows_are_found_whole(spark, docs, texts, none, monkeypatch):
    long = texts[10].split()
    items = [("b", " ".join(long[3:18])), ("a", "TWO, words!"), ("c", None), ("d", "..."), ("a", "one")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = by_id(decontaminate.contamination(docs, benchmark), "n_hit", "items")
    assert whole[10] == (15, ["b"]) and whole[5] == (2, ["a"]) and whole[4] == (1, ["a"]) and whole[0] == (0, [])
    monkeypatch.setattr(decontaminate, "BLOCK_TEXT_BYTES", 40)
    assert by_id(decontaminate.contamination(docs, benchmark), "n_hit", "items") == whole
    clean = {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert clean == {i for i, (n, _) in whole.items() if n == 0}
    assert decontaminate.contamination(none, benchmark).count() == 0


def test_pieces_equal_the_library(docs, texts, none):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    got = by_id(pieces.encode(docs, pieces.default_model()), "ids", "decoded")
    for i, text in texts.items():
        ids = [model.bos_id(), *model.encode(text or ""), model.eos_id()]
        assert (np.frombuffer(got[i][0], "<u4").tolist(), got[i][1]) == (ids, model.decode(ids))
    odd = ["▁", " a ", "a  b", "<s>", "\x00", "日本 🙂\n", "a ", "  "]
    table = pieces.ChunkTable(open(pieces.default_model(), "rb").read())
    assert [np.frombuffer(i, "<u4").tolist() for i, _ in table.encode(odd)] == model.encode(odd)
    assert pieces.encode(none, pieces.default_model()).count() == 0


def test_shared_prefixes_give_the_best_segmentation():
    vocabulary = {"a": -2.0, "b": -2.0, "ab": -3.0, "abc": -9.0, "c": -1.0}

    def best(word: str) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        ways = [(best(word[:k])[0] + vocabulary[word[k:]], best(word[:k])[1] + 1) for k in range(len(word)) if word[k:] in vocabulary]
        return max(ways)

    words = {"a", "ab", "abc", "abab", "cab", "cabc", "bb"}
    assert tokens.count_pieces(words, vocabulary) == {w: best(w)[1] for w in words}
    assert tokens.count_pieces({"é"}, vocabulary) == {"é": 2}


def test_languages_of_held_out_texts(spark, none):
    data = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.fit(data.where("doc_id % 2 = 0"))
    held = language.predict(data.where("doc_id % 2 = 1"), model).join(data.select("doc_id", "lang"), "doc_id")
    right, total = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert right >= 0.97 * total
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    assert set(by_id(language.predict(odd, model), "lang_pred", "score").values()) == {("und", 0.0)}
    assert language.fit(none) is None and set(by_id(language.predict(odd, None), "lang_pred").values()) == {("und",)}


def test_more_languages_than_bits_of_a_word(spark):
    rnd = random.Random(3)
    # Made-up languages, each with words of its own.
    words = {f"l{i:03}": ["".join(rnd.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(12)] for i in range(130)}
    rows = [(4 * i + k, " ".join(rnd.sample(w, 10)), x) for i, (x, w) in enumerate(words.items()) for k in range(4)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert by_id(language.predict(data, language.fit(data)), "lang_pred") == {i: (x,) for i, _, x in rows}


def test_shards_hold_like_bytes_and_gapless_slots(spark, none):
    rnd = random.Random(2)
    rows = [(i, "x" * rnd.randint(0, 400) if i % 3 else "copy " * 40, rnd.choice(["en", None])) for i in range(3000)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    placed = shards.shard(data, 7).toPandas()
    size = placed.groupby("shard")["size"].sum()
    assert len(placed) == 3000 and len(size) == 7 and size.max() < 1.03 * size.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    assert shards.shard(none, 7).count() == 0


def test_the_article_is_found_without_boilerplate(spark):
    page = (
        "<html><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>First&nbsp;text<br>goes on<p>Ok."
        "<div class=comments><p>A long comment by a reader of this page.</p></div></article>"
        "<div class='ad'>Buy this now.</div><footer>Imprint</footer><script>var t='</p>'</script></body></html>"
    )
    learned = pages.fit([page] * 20)
    for model in (learned, pages.fit([])):
        assert model.extract(page) == "A & B\nFirst text goes on\nOk."
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<nav>x</nav>")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in pages.extract(table, learned).collect()} == {1: learned.extract(page), 2: "", 3: ""}


@pytest.mark.parametrize(
    "hidden",
    [
        "<script>for(i=0;i<n;i++)s+=i;</script>",
        "<SCRIPT>if(a<b)c='</p>'</Script >",
        "<style>/* <b */</style>",
        "<template><script>i<n</script><!-- </template> --></template>",
        "<svg><title>a<b</title></svg>",
    ],
)
def test_text_after_scripts_is_kept(hidden):
    assert [t for t in pages.parse(f"<p>One</p>{hidden}<p>Two</p>").text if t] == ["One", "Two"]
    assert [t for t in pages.parse(f"<p>One</p>{hidden[:-3]}").text if t] == ["One"]
