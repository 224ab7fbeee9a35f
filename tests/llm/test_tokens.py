"""Token ids, packed sequences and token files against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_texts, prose
from tidewater.llm import packing, token_files
from tidewater.llm.tokens import Encoder

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


@pytest.fixture(scope="module", params=FILES)
def pair(request):
    return Tokenizer.from_file(FILES[request.param]), Encoder(FILES[request.param])


def plain_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(text=st.lists(st.sampled_from(["a", "Bc", " ", "  ", "\n", "\t", "　", "'s", "12", "é", "́", "\0", "!?", "\r", "Σ", "ß", "İ", "<|endoftext|>"]), max_size=12).map("".join))
def test_encoder_gives_the_tokenizers_ids(pair, text):
    plain, encoder = pair
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_ids(plain, text)


def test_strings_of_special_tokens_give_the_token(spark, tmp_path):
    texts = [(1, "hello <|endoftext|> world"), (2, "<|endoftext|>"), (3, "a<|endoftext|>b"), (4, "x\n<|endoftext|>\n")]
    docs = documents(spark, texts)
    packed = packing.pack_documents(docs, FILES["byte_bpe_50k.json"], end_id=2, keep_ids=True).collect()
    token_files.write_tokens(docs, str(tmp_path / "ids"), FILES["word_bpe_49k.json"], end_id=1)
    written = {r["doc_id"]: r["ids"] for r in token_files.read_tokens(spark, str(tmp_path / "ids")).collect()}
    for name, end, found in (("byte_bpe_50k.json", 2, {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packed}), ("word_bpe_49k.json", 1, written)):
        plain = Tokenizer.from_file(FILES[name])
        special = plain.token_to_id("<|endoftext|>")
        assert found == {i: [*plain_ids(plain, t), end] for i, t in texts} and all(special in ids for ids in found.values())


def test_packing_places_every_token_once(spark):
    texts = [*odd_texts(), *((100 + i, prose(20 + 37 * i % 900, i)) for i in range(60))]
    plain = Tokenizer.from_file(FILES["byte_bpe_50k.json"])
    rows = packing.pack_documents(documents(spark, texts), FILES["byte_bpe_50k.json"], end_id=2, capacity=256, keep_ids=True).collect()
    found = sorted((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["piece"], r["start"]) for r in rows)
    wanted = []
    for doc_id, text in texts:
        ids = [*plain_ids(plain, text), 2]
        first = len(ids) % 256 or 256
        cuts = [0, len(ids)] if len(ids) <= 256 else [0, *range(first, len(ids) + 1, 256)]
        wanted += [(doc_id, ids[a:b], i, a) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert found == sorted(wanted)
    assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] == len(r["ids"]) // 4 for r in rows)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 256) + 1


def test_crossover_keeps_all_lengths_and_injects_whole_bins():
    bins = packing.best_fit([60, 50, 50, 40, 30, 30, 20, 10], 100)
    mixed = packing.inject(bins, [(50, 50), (60, 40), (99, 1)], 100)
    assert sorted(n for b in mixed for n in b) == sorted(n for b in bins for n in b)
    assert (50, 50) in mixed and (60, 40) in mixed and all(sum(b) <= 100 for b in mixed)


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    texts, path = odd_texts(), str(tmp_path / "ids")
    plain = Tokenizer.from_file(FILES["word_bpe_49k.json"])
    token_files.write_tokens(documents(spark, texts), path, FILES["word_bpe_49k.json"], end_id=1)
    read = token_files.read_tokens(spark, path)
    rows = sorted(read.collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted(i for i, _ in texts)
    assert sorted(tuple(r["ids"]) for r in rows) == sorted((*plain_ids(plain, t), 1) for _, t in texts)
    assert [r["start"] for r in rows] == [sum(x["n_tokens"] for x in rows[:i]) for i in range(len(rows))]
    crcs = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in token_files.token_digests(read).collect()}
    assert all(crcs[r["doc_id"], r["start"]] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows)
    assert read.filter("doc_id = 11").count() == 1


def test_empty_tables(spark, tmp_path):
    none = documents(spark, [])
    assert packing.pack_documents(none, FILES["byte_bpe_50k.json"]).count() == 0
    token_files.write_tokens(none, str(tmp_path / "none"), FILES["word_bpe_49k.json"], end_id=1)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
