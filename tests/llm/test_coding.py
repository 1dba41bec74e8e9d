"""The id coder, token ids of texts, suffix arrays and word hashes against plain Python."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from bizlink.llm import tokens
from bizlink.llm.idcoder import decode_blocks, encode_blocks
from bizlink.llm.suffixes import suffix_array
from bizlink.llm.words import distinct_per_row, shingle_hashes, word_hashes

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("ids, block", [
    (np.random.default_rng(0).integers(0, 65536, 3000), 700), (np.zeros(500, int), 64), (np.array([5]), 10),
    (np.random.default_rng(1).integers(0, 3, 5000), 4096), (np.zeros(0, int), 8)])
def test_blocks_give_back_their_ids(ids, block):
    sizes = [min(block, len(ids) - k) for k in range(0, len(ids), block)]
    found = decode_blocks(encode_blocks(ids, block), sizes)
    assert np.concatenate([np.zeros(0, int), *found]).tolist() == ids.tolist()


def test_damaged_block_is_an_error():
    block = bytearray(encode_blocks(np.arange(300), 300)[0])
    block[40] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        decode_blocks([bytes(block)], [300])


def test_blocks_of_different_sizes_are_read_together():
    parts = [np.arange(n) % 7 * 900 for n in (1, 9, 700, 4096, 5000)]
    blocks = [encode_blocks(ids, 5000)[0] for ids in parts]
    assert [x.tolist() for x in decode_blocks(blocks, [len(x) for x in parts])] == [x.tolist() for x in parts]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
@pytest.mark.parametrize("limit", [1_000_000, 500])
def test_texts_are_tokenized_as_wholes(monkeypatch, limit):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", limit)
    rng = random.Random(2)
    parts = [*" \n\t\u00a0\u3000\u0085aB1'.,é漢😀", "'s", "  ", "ing"]  # made up for the test
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(900)] + [None, "", " "]
    plain = tokens._tokenizer(TOKENIZER)[0]
    for k in range(0, len(texts), 300):
        wanted = [plain.encode(x or "", add_special_tokens=False).ids for x in texts[k:k + 300]]
        ids, counts = tokens.encode_texts(pa.array(texts[k:k + 300]), TOKENIZER)
        assert (ids.tolist(), counts.tolist()) == (sum(wanted, []), [len(x) for x in wanted])


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_known_words_are_not_tokenized_again(monkeypatch):
    first, _ = tokens.encode_texts(pa.array(["one two three", "two three four"]), TOKENIZER)
    encoded, encode = [], tokens._encode_pieces
    monkeypatch.setattr(tokens, "_encode_pieces", lambda data, starts, *rest: (
        encoded.append(len(starts)), encode(data, starts, *rest))[1])
    again, _ = tokens.encode_texts(pa.array(["one two three", "two three four"]), TOKENIZER)
    assert encoded == [0] and again.tolist() == first.tolist()


def test_suffix_array_is_sorted():
    rng = random.Random(4)
    for _ in range(800):
        text = bytes(rng.randrange(rng.choice([1, 2, 4, 26])) for _ in range(rng.randint(0, 40))) * rng.randint(1, 3)
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_shingles_are_those_of_split_words():
    texts = ["A b\tc  d", None, "", " \n ", "one", "É b C d É B c D", "x" * 3000 + " y"]
    hashes = distinct_per_row(*shingle_hashes(*word_hashes(pa.array(texts)), 3))
    words = [(t or "").encode().lower().split() for t in texts]
    plain = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in words]
    assert [len(h) for h in hashes] == [len(p) for p in plain]
