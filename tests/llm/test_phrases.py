"""Collocations, ranked search and benchmark passages against brute force on small corpora."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import documents, odd_texts, prose
from tidewater.llm import benchmarks, collocations, decontamination, search

ITEMS = "item_id long, text string, score long, words string"


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def plain_collocations(docs: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            own = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(own[i : i + n]) for n in range(1, 6) for i in range(len(own) - n + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and c >= often[p[i:j]]}
        rows = []
        for p in often.keys() - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])]
    return sorted(out)


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 500)
    texts = [(i, t) for i, t in odd_texts() if len(t or "") < 9999]
    texts += [(100 + i, f"{prose(60, i, 'ab')}. One two three, FOUR five\tsix seven eight! é\xa0x \x00 é\xa0x \x00\x0bone two; one two three") for i in range(60)]
    docs = documents(spark, texts).union(documents(spark, texts[9:40], lang=None)).union(documents(spark, [(1, "solo")], lang="few")).repartition(5)
    found = collocations.mine_collocations(docs, least=8, most=50)
    wanted = plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], 8, 50)
    assert sorted(tuple(r) for r in found.collect()) == wanted and {len(r[2].split(" ")) for r in wanted} > {2, 5}
    assert collocations.mine_collocations(documents(spark, [])).count() == 0
    assert collocations.mine_collocations(documents(spark, [(1, None), (2, "")])).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "PART_BYTES", 20)
    text = "a b. c " + "long" * 10 + " d, e\nf g h i j k l"
    parts = list(collocations._parts(text))
    assert len(parts) > 2 and all(p[-1] == b"." for p in parts)
    monkeypatch.undo()
    assert sum(parts, []) == list(collocations._parts(text))[0]


@pytest.mark.parametrize("bits,quotient", [(1, 0), (3, 2), (20, 7), (32, 12)])
def test_quotient_filters_lose_nothing(bits, quotient):
    counter = collocations.QuotientFilter(bits, quotient)
    left, right = np.random.default_rng(bits).integers(0, 1 << bits, (2, 3000), dtype=np.uint64)
    keys, counts = np.unique(counter.mix(left, right), return_counts=True)
    found = Counter()
    for shard, lower, times in counter.shards(keys, counts):
        assert shard < 1 << quotient
        for a, b, n in zip(*counter.pairs(shard, counter.remainders(lower)), collocations.unpacked(times)):
            found[int(a), int(b)] += int(n)
    assert found == Counter(zip(left.tolist(), right.tolist()))


def plain_ranks(docs: list[tuple], items: dict, most: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    with_terms, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item_id, wanted in items.items():
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * with_terms // total
            score = sum(math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in wanted if c[w])
            scored += [(-score, doc_id is None, doc_id)] if score else []
        out += [(item_id, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:most])]
    return sorted(out, key=repr)


def test_ranks_equal_brute_force(spark, monkeypatch):
    texts = [*odd_texts(), (None, prose(30, 1)), *((100 + i, prose(1 + i % 70, i % 90, "abcé")) for i in range(300)), *((1000 + i, "tie tie") for i in range(40))]
    items = [(1, prose(25, 3, "abcé"), 0, ""), (2, "Tie", 0, ""), (2, "É b", 0, ""), (3, None, 0, ""), (4, "12 --", 0, ""), (None, "a", 0, "")]
    ids = {i: {w for j, t, *_ in items if j == i for w in terms(t)} for i, *_ in items}
    found = search.rank_documents(documents(spark, texts).repartition(4), spark.createDataFrame(items, ITEMS), most=10)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_ranks(texts, ids, 10)
    assert search.rank_documents(documents(spark, []), spark.createDataFrame(items, ITEMS)).count() == 0
    assert search.rank_documents(documents(spark, texts), spark.createDataFrame([], ITEMS)).count() == 0


def test_large_sums_are_added_exactly():
    weights = np.full(3000, 40_000, np.int64)
    tiles = search.Tiles([list(range(3000)), [5]], weights)
    tiles._exact = 7
    term = np.arange(3000)
    (first, scores), = tiles.scores(np.zeros(3000, int), term, 999_983 - term, 1)
    assert first == 0 and scores.tolist() == [[sum(40_000 * (999_983 - i) for i in range(3000)), 40_000 * (999_983 - 5)]]


def plain_hits(text: str | None, items: list[tuple], size: int) -> tuple:
    own, hit, met = terms(text), set(), set()
    for item_id, item, *_ in items:
        words = terms(item)
        n = min(size, len(words))
        windows = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
        for i in range(len(own) - n + 1 if windows else 0):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                met |= {str(item_id)} if item_id is not None else set()
    return len(own), len(hit), sorted(met)


@pytest.mark.parametrize("size", [1, 3, 10])
def test_benchmark_passages_equal_brute_force(spark, size):
    long = [prose(40, i, "ab") for i in range(4)]
    items = [(i, t, 0, "") for i, t in enumerate(long)] + [(10, "Only four words here", 0, ""), (9, None, 0, ""), (8, "?!", 0, ""), (None, prose(12, 77), 0, ""), (11, long[0], 0, "")]
    quoted = [f"{prose(20, 50 + i)} {' -- '.join(long[i % 4].upper().split()[i : i + 5 + i])}\n{prose(9, i, 'ab')}" for i in range(20)]
    texts = [*odd_texts(), *((100 + i, t) for i, t in enumerate(quoted)), (200, "\U0001f600 (only FOUR, words: here)"), (201, prose(12, 77)), (202, long[0] * 3)]
    rows = decontamination.find_benchmark_passages(documents(spark, texts), spark.createDataFrame(items, ITEMS), size).collect()
    found = sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"]) for r in rows)
    assert found == sorted((i or 0, *plain_hits(t, items, size)) for i, t in texts)
    by_id = dict(texts)
    for r in rows:
        if r["n_hit"]:
            inside = [terms(by_id[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]]
            assert sum(map(len, inside)) == r["n_hit"]
    assert [r["spans"] for r in rows if r["doc_id"] == 200 and size > 1] == ([[(3, 25)]] if size > 1 else [])
    none = decontamination.find_benchmark_passages(documents(spark, texts), spark.createDataFrame([], ITEMS), size)
    assert none.filter("n_hit = 0").count() == len(texts)
    assert decontamination.find_benchmark_passages(documents(spark, []), spark.createDataFrame(items, ITEMS), size).count() == 0


def test_a_benchmark_beyond_the_bound_is_refused(spark, monkeypatch):
    monkeypatch.setattr(benchmarks, "MOST_BYTES", 100)
    with pytest.raises(ValueError, match="parts"):
        benchmarks.items(spark.createDataFrame([(1, "x" * 101, 0, "")], ITEMS))
