"""Document operators against brute-force versions. All texts here are made up for the tests."""

import collections
import random

import numpy as np
import pytest

from courierlens.llm.language import identify_languages, learn_languages
from courierlens.llm.line_dedup import CuckooFilter, LineIndex, drop_repeated_lines
from courierlens.llm.minhash import near_duplicates, sketch
from courierlens.llm.mixing import MOST_COPIES, mix_sources, mixing_plan, word_count
from courierlens.llm.packing import LENGTHS, pack, pack_documents
from courierlens.sources.tables import read_table
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, component_id string"


def _texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    base = [[f"w{rng.randrange(400)}" for _ in range(80)] for _ in range(12)]
    out = [None, "", " \t\n", "one", "One", "two words", "a b c", "A  b\nc", "é è ü x", "w " * 3000]
    for words in base:
        for _ in range(8):
            near = words.copy()
            for _ in range(rng.randrange(5)):
                near[rng.randrange(80)] = "changed"
            out.append(" ".join(near))
    return out + out[:20]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", ["a", "b", None][i % 3], "other") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


def _reachable(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, width, percent):
    sets = {}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = _reachable(sets, links)
    got = {r.doc_id: r for r in near_duplicates(docs, width=width, percent=percent).collect()}
    assert len(got) == len(sets)
    for i, members in sets.items():
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(members), least[i], least[i] == i)


def test_sketch_coordinates_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    agree = []
    for _ in range(60):
        a = rng.integers(0, 2**63, 300).astype(np.uint64)
        b = np.concatenate([a[:240], rng.integers(0, 2**63, 60).astype(np.uint64)])
        agree.append((sketch(a, 160) == sketch(b, 160)).mean())
    assert abs(np.mean(agree) - 240 / 360) < 0.02
    assert len(sketch(a[:1], 160)) == 160


def _without_repeats(texts: dict[int, str | None], min_docs: int, min_chars: int) -> dict[int, tuple]:
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    held = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(held[key(x)]) < min_docs or max(held[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def _line_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    lines = [f"{'Ä' if k % 3 else 'A'} line number {k} of the made-up texts" for k in range(30)]
    return {i: rng.choice(["\n", "\r\n"]).join(rng.choice(["", " ", "\t"]) + rng.choice(lines) for _ in range(6))
            for i in range(80)} | {80: None, 81: "", 82: "\n\n", 83: lines[0].upper() + "\n" + lines[0]}


def test_line_index_is_reversible(spark):
    texts = _line_texts()
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    first, rest = rows.where("id < 50"), rows.where("id >= 50")
    index = LineIndex.build(first, min_docs=4, min_chars=20)
    grown = index.insert(rest)
    back = grown.delete(rest)
    for now, upto in ((index, 50), (grown, 100), (back, 50)):
        held = {i: t for i, t in texts.items() if i < upto}
        got = {r.id: (r.n_lines, r.n_dropped, r.text) for r in now.clean(rows.where(f"id < {upto}")).collect()}
        assert got == _without_repeats(held, 4, 20)


def test_dropping_lines_keeps_other_columns(spark):
    rows = spark.createDataFrame([(i, t, "x", i) for i, t in _line_texts().items()],
                                 "doc_id long, text string, id string, n_lines long")
    got = drop_repeated_lines(rows, min_docs=4, min_chars=20)
    assert got.columns == ["doc_id", "text", "id", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == _without_repeats(_line_texts(), 4, 20)


def test_cuckoo_filter_inserts_and_deletes():
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 30_000)
    cuckoo = CuckooFilter.of(keys[:10_000])
    assert cuckoo.insert(keys[10_000:12_000])
    cuckoo = CuckooFilter.load(cuckoo.dump())
    assert cuckoo.contains(keys[:12_000]).all()
    assert cuckoo.contains(keys[12_000:]).mean() < 0.001
    cuckoo.delete(keys[:6_000])
    assert cuckoo.contains(keys[6_000:12_000]).all()
    assert cuckoo.contains(keys[:6_000]).mean() < 0.001


def test_mixing_targets_by_repeated_sharing(spark):
    sizes = {"a": 10, "b": 1000, "c": 40, "d": 5000, None: 300}
    rows = [(k, " ".join(["w"] * 10), s) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    docs = spark.createDataFrame([*rows, (-1, None, "a"), (None, "w", "empty")], "doc_id long, text string, source string")
    order = ["a", "b", "c", "d", "empty", None]
    sizes["empty"] = 1
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > MOST_COPIES * sizes[s]}
        target |= {s: MOST_COPIES * sizes[s] for s in full} if full else share
        left -= sum(MOST_COPIES * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    plan = mixing_plan(docs).collect()
    taken = collections.Counter()
    for r in plan:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source] and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - target[s]) <= 10 for s in order)
    assert sorted(map(str, plan)) == sorted(map(str, mixing_plan(docs.repartition(3)).collect()))
    copies = collections.Counter(r.doc_id for r in mix_sources(docs).collect())
    assert copies == collections.Counter({r.id: r.copies for r in plan if r.copies})


def test_packing_covers_documents_within_the_lengths(spark):
    rng = random.Random(2)
    sizes = [0, None, -3, 1, 8192, 8193, 100_000, *(int(rng.expovariate(1 / 900)) for _ in range(500))]
    docs = spark.createDataFrame([(i, s, 1) for i, s in enumerate(sizes)], "doc_id long, size long, bin_id int")
    rows = pack_documents(docs, F.col("size")).toPandas()
    assert rows.groupby("doc_id").n_tokens.sum().tolist() == [max(0, s or 0) for s in sizes]
    bins = rows.groupby("bin_id").agg(used=("n_tokens", "sum"), length=("bin_length", "first"))
    assert (bins.used <= bins.length).all() and set(bins.length) <= set(LENGTHS)
    assert bins.used.sum() > 0.97 * bins.length.sum()
    assert pack([5, 3, 3], (4, 8))[1] == [8, 4]


@pytest.mark.parametrize(("sizes", "lengths", "share"), [
    ([2900] * 600, (3000, 8192), 0.96), ([2900] * 300 + [2390] * 300, (3000, 8192), 0.96), ([2730] * 600, (3000, 8192), 0.99),
    ([700] * 900 + [1] * 900, (1000, 1400, 2000), 0.99), ([5000] * 2000 + [1] * 2000, LENGTHS, 0.6), ([0] * 50, LENGTHS, 0)])
def test_packing_opens_the_length_that_fills_best(sizes, lengths, share):
    bins, found = pack(sizes, lengths)
    used = np.bincount(bins, weights=sizes)
    assert (used <= found).all() and sum(sizes) >= share * sum(found)


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = learn_languages(docs.where("doc_id % 4 <> 2"))
    keys = {"doc_id": F.col("doc_id"), "lang": F.col("lang")}
    found = identify_languages(docs.where("doc_id % 4 = 2"), model, keys)
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    english, german = (docs.where(f"lang = '{x}' and doc_id % 4 = 2 and length(text) > 500").first().text[:500] for x in ("en", "de"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %\n"), (4, f"{english} {german}"), (5, english * 2000)], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(odd, model, {"doc_id": F.col("doc_id")}).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and got[1].score == 0
    assert {"en", "de"} <= got[4].languages.keys() and 0.3 < got[4].score < 0.7
    assert got[5].lang_pred == "en"
    nothing = identify_languages(odd, learn_languages(docs.limit(0)), {"doc_id": F.col("doc_id")})
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates(none).isEmpty()
    assert drop_repeated_lines(none).isEmpty()
    assert mix_sources(none).isEmpty()
    assert pack_documents(none, word_count(F.col("text"))).isEmpty()
