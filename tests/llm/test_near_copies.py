"""Near-copy operators against brute force: SimHash classes, embeddings, fingerprints, components."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash

from tests.llm.samples import documents, odd_texts, prose
from tidewater.llm import embeddings, fingerprints, simhash
from tidewater.operators.components import components


def classes(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    """The smallest node that each reaches, by spreading it until nothing changes."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(139, 200), (300, 300), (7, 3)]
    nodes = sorted({n for pair in links for n in pair})
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in classes(links, nodes).items() if n != 300}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_classes_equal_brute_force(spark):
    base = prose(400, 5).split()
    near = [(1000 + i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(0, 400, 5)]
    texts = [(i, t if len(t or "") < 9999 else t[:3000]) for i, t in odd_texts()] + near + [(2000 + i, prose(50, 50 + i)) for i in range(40)]
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {t: plain_fingerprint(t) for _, t in texts}
    assert sorted((r["doc_id"], r["fingerprint"]) for r in rows) == sorted((i, f"{prints[t]:016x}") for i, t in texts)
    links = [(i, j) for i, a in texts for j, b in texts if (prints[a] ^ prints[b]).bit_count() <= 3]
    wanted = classes(links, [i for i, _ in texts])
    assert len({wanted[i] for i, _ in near}) < len(near) / 2
    assert {r["doc_id"]: r["component_id"] for r in rows} == wanted
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_gray_index_finds_all_close_patterns():
    chance = np.random.default_rng(3)
    centres = chance.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << chance.integers(0, 48, (600, 2)).astype(np.uint64)
    bits = np.unique(centres[chance.integers(0, 30, 600)] ^ flips[:, 0] ^ flips[:, 1])
    ids = np.arange(len(bits))
    node, root = simhash.linked(bits, np.zeros(len(bits), int), ids, 3)
    links = [(int(i), int(j)) for i in ids for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 3)]
    wanted = classes(links, ids.tolist())
    assert {**{int(i): int(i) for i in ids}, **dict(zip(node.tolist(), root.tolist()))} == wanted


def test_embedding_links_equal_brute_force(spark):
    chance = np.random.default_rng(1)
    centres = chance.normal(size=(40, 16))
    vectors = [(i, (centres[i % 40] + chance.normal(size=16) * 0.12).tolist()) for i in range(600)]
    vectors += [(700 + i, vectors[0][1]) for i in range(5)] + [(800, [2 * x for x in vectors[1][1]])]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [float("inf")] * 16), (905, [None] * 16), (906, [1.0])]
    rows = embeddings.near_vectors(spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<float>, links string")).collect()
    found = {r["vec_id"]: r for r in rows}
    unit = np.array([v for _, v in vectors], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    ids = [i for i, _ in vectors]
    exact = {i: int(near[k].sum()) - 1 for k, i in enumerate(ids)}
    assert {i: found[i]["n_links"] for i in ids} == exact and sum(exact.values()) > 0
    wanted = classes([(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))], ids)
    assert {i: found[i]["component_id"] for i in ids} == wanted
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i, _ in odd)
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_loose_pairs_are_found_beside_a_large_tight_group(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 20)
    chance = np.random.default_rng(2)
    tight = chance.normal(size=16) + chance.normal(size=(1000, 16)) * 0.001
    ends = chance.normal(size=(1000, 16))
    vectors = np.concatenate([tight, ends, ends + chance.normal(size=(1000, 16)) * 0.28]).astype(np.float32)
    rows = embeddings.near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")).collect()
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    exact = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert 500 < exact[1000:].sum() < 3000
    assert {r["vec_id"]: r["n_links"] for r in rows} == dict(enumerate(exact.tolist()))


def test_visitors_of_a_small_cell_come_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 50)
    rows = [(i, 1, [1.0], 0, [0, 1]) for i in range(1000)] + [(1000 + i, 1, [1.0], 1, [1]) for i in range(10)]
    placed = spark.createDataFrame(rows, "node long, copies long, embedding array<float>, cell long, visits array<long>")
    homes, guests = (side.filter("at = 1").select("node", "home", "guest").collect() for side in embeddings.dealt(placed))
    blocks = Counter((r["home"], r["guest"]) for r in guests)
    assert max(blocks.values()) < 100 and len(guests) == 1010
    assert Counter((h["node"], r["node"]) for h in homes for r in guests if h[1:] == r[1:]) == Counter((h, g) for h in range(1000, 1010) for g in range(1010))


def test_vectors_of_each_width_are_compared(spark):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [1.0] * 9), (7, [2.0]), (8, [3.0])]
    rows = embeddings.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (1, 7), 8: (1, 7)}


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_equal_samples_estimate_weighted_likeness():
    errors = []
    for seed in range(120):
        a = prose(300, seed, "ab" if seed % 2 else "abcdefgh").split()
        b = [*a[: 2 * seed], *prose(300 - 2 * seed, 1000 + seed, "ab").split()]
        one, two = shingles(" ".join(a)), shingles(" ".join(b))
        prints = fingerprints.signatures([" ".join(a).encode(), " ".join(b).encode()])
        errors.append((prints[0] == prints[1]).mean() - (one & two).total() / (one | two).total())
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.06


def test_a_passage_repeated_often_counts_by_its_weight():
    often, other = ["again"] * 10_004, ["anew"] * 10_004
    one, two = prose(1270, 1).split(), prose(1270, 2).split()
    for a, b in (([*often, *one], [*often, *two]), ([*often, *one], [*other, *one]), (often, [*often, *often])):
        first, second = shingles(" ".join(a)), shingles(" ".join(b))
        prints = fingerprints.signatures([" ".join(a).encode(), " ".join(b).encode()])
        assert abs((prints[0] == prints[1]).mean() - (first & second).total() / (first | second).total()) < 0.12


def test_edits_take_their_second_half_from_the_next_document(spark):
    texts = [(i, t) for i, t in dict(odd_texts()).items()]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(documents(spark, texts)).collect()}
    order = sorted(texts)
    assert len(rows) == len(texts)
    for (doc_id, text), (_, other) in zip(order, [*order[1:], order[0]]):
        text, other = text or "", other or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id]["n_chars"] == len(text)
    assert rows[2]["fingerprint"] == rows[9]["fingerprint"] and rows[3]["fingerprint"] == rows[7]["fingerprint"]
    assert fingerprints.fingerprint_edits(documents(spark, odd_texts())).count() == len(odd_texts())
    assert fingerprints.fingerprint_edits(documents(spark, [])).count() == 0
