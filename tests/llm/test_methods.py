"""Each method against a plain version of what it computes; texts, numbers and secrets are made up for the tests."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pytest

from lodgeflow.llm import bit_sliced, byte_bpe, neighbour_graph, packing, personal_data, simhash, toxicity, warc
from lodgeflow.llm.caching import Memo


def test_byte_bpe_matches_the_tokenizer_library():
    import tiktoken

    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    own, chance = byte_bpe.ByteBpe(ranks), random.Random(3)
    texts = ["", " ", "a" * 5000, "x \n  y", "\x1c\x85 a", "naïve 日本 🙂 don't"]
    texts += ["".join(chance.choices("ab ethn'é日 \n0.", k=40)) for _ in range(500)]
    texts += [" ".join("".join(chance.choices("aethnßÉ.,!'\n\t\u2028", k=5)) for _ in range(30)) for _ in range(200)]
    texts.append("".join(chance.choices("abcdefghij", k=30_000)))
    own._transducer.max_states = 5000  # few enough for states to be forgotten within a text
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text


def test_fuzzy_keys_meet_for_every_pair_within_four_bits():
    table, chance = simhash.golay_table(), np.random.default_rng(1)
    left = chance.integers(-(2**63), 2**63, 500)
    flips = [sum(1 << int(b) for b in chance.choice(64, chance.integers(0, 5), replace=False)) for _ in left]
    right = (left.view(np.uint64) ^ np.array(flips, np.uint64)).view(np.int64)
    keys = [set(zip(*(part.tolist() for part in simhash.fuzzy_keys(side, table)))) for side in (left, right)]
    assert {owner for owner, _ in keys[0] & keys[1]} == set(range(500))


def test_packing_fills_windows_and_keeps_every_id():
    chance = random.Random(5)
    docs = [(n, np.arange(chance.choice([1, 7, 90, 300, 1000]), dtype="<u4").tobytes()) for n in range(300)]
    seen = {}
    for sequence in packing.pack(iter(docs), window=256):
        total = sum(map(len, sequence))
        assert total == 256 or total & (total - 1) == 0
        for piece in sequence:
            seen.setdefault(piece.doc_id, []).append((piece.start, piece.ids))
    assert {n: b"".join(ids for _, ids in sorted(pieces)) for n, pieces in seen.items()} == dict(docs)


def test_fullest_finds_the_best_sum():
    assert sorted(packing.fullest([3, 5, 8], {3: 1, 5: 2, 8: 1}, 12)) == [3, 8]
    assert packing.fullest([3], {3: 9}, 2) == []


@pytest.mark.parametrize("payloads", [[b""], [b"<p>same</p>"] * 40, [os.urandom(3000) for _ in range(30)]])
def test_archives_read_back(payloads):
    records = [warc.format_record(n, None if n % 2 else "http://a/\r\n", p, None, "2024-01-01T00:00:00Z") for n, p in enumerate(payloads)]
    out = io.BytesIO()
    warc.write_archive(records, out)
    out.seek(0)
    parsed = [warc.parse_record(record) for record in warc.read_archive(out)]
    assert [row[-1] for row in parsed] == payloads


def test_bit_sliced_search_is_exact():
    chance = np.random.default_rng(2)
    values = chance.integers(-9, 10, (300, 5))
    slices = bit_sliced.build_slices(values)
    allowed = np.packbits(np.arange(slices.shape[2] * 64) < 300, bitorder="little").view(np.uint64)
    for query in (values[0], np.zeros(5, int), -values[7]):
        best = np.lexsort((np.arange(300), -(values @ query)))[:5]
        assert set(bit_sliced.top_rows(slices, query, allowed, 5).tolist()) == set(best.tolist())


def test_graph_search_finds_all_links():
    chance = np.random.default_rng(4)
    near = chance.normal(size=(1, 16)) + chance.normal(scale=0.02, size=(200, 16))
    vectors = np.concatenate([near, chance.normal(size=(800, 16))]).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, nodes = neighbour_graph.find_links(vectors, neighbour_graph.build_graph(vectors), vectors, 0.93)
    found = set(zip(rows.tolist(), nodes.tolist()))
    assert found >= set(zip(*(side.tolist() for side in np.nonzero(vectors @ vectors.T >= 0.93))))


def test_personal_data_patterns():
    text = "Mail a@b.example or +44 20 7946 0958; 10.0.0.1 but not 10.0.0.999; 4111 1111 1111 1111"
    assert [span[2] for span in personal_data.base_spans(text)] == ["email", "phone", "ip", "card"]
    assert personal_data.base_spans("@ a@b 300.1.1.1 +12") == []


def test_neighbouring_numbers_are_proposed_one_by_one():
    text = "4111111111111111 5500005555555559 and 10.0.0.1 (017) 555-7713"
    found = personal_data.candidates(text, personal_data.base_spans(text))
    assert [text[c[0] : c[1]] for c in found if c[2] == "card"] == ["4111111111111111", "5500005555555559"]
    assert "(017) 555-7713" in [text[c[0] : c[1]] for c in found if c[2] == "phone" and c[3] is None]


def test_best_spans_cover_most():
    assert personal_data.best_spans([(0, 5, 0.9), (3, 12, 0.8), (6, 12, 0.9), (12, 14, 0.7)]) == [0, 2, 3]
    assert personal_data.best_spans([]) == []


def test_toxicity_learns_a_word():
    words = ["calm words here", "some other prose", "plain text again"]
    texts = [f"{words[n % 3]} {'blarghish' if n % 4 == 0 else 'kind'}" for n in range(80)]
    rows = [np.fromiter(set().union(*map(toxicity.word_ngrams, toxicity.text_words(t))), np.uint32) for t in texts]
    ngrams, weights, bias = toxicity.fit(rows, np.array([n % 4 == 0 for n in range(80)], float))
    model = toxicity.Model(dict(zip(ngrams.tolist(), weights.tolist())), bias)
    assert model.score("unseen blarghish") > 0.5 > model.score("unseen prose")
    assert 0 <= model.score("") < 0.5


def test_known_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    whole, chance = Tokenizer.from_str(vocabulary), random.Random(6)
    whole.encode_special_tokens = True
    own = packing.WordTokenizer(vocabulary, max_words=50)  # few enough for words to be forgotten and met again
    for _ in range(60):
        for letters in ("abcé1.,'■", "sTÉßàÿµªİΣ\u0301\u00ad1#$^|`~'\t"):
            text = " ".join("".join(chance.choices(letters, k=chance.randint(0, 4))) for _ in range(60))
            assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_long_words_are_not_kept():
    calls = []
    table = Memo(lambda word: calls.append(word) or len(word), limit=10)
    assert [table["x" * size] for size in (3, 3, 9000, 9000)] == [3, 3, 9000, 9000]
    assert len(calls) == 3 and list(table) == ["xxx"]
