import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from gridspan.llm import bpe, packing, token_counts
from gridspan.llm.vocabulary import byte_tokens, tokenizer_path
from tests.llm.helpers import ODD_TEXTS, odd_documents


def texts():
    draw = random.Random(1)
    made = ["".join(draw.choice("aabcdeinth '.\n") for _ in range(200)) for _ in range(100)]
    return [t for t in ODD_TEXTS if t] + made


def test_codec_equals_the_library():
    path = tokenizer_path(bpe.VOCABULARY)
    codec, library = bpe.text_codec(path), Tokenizer.from_file(path)
    for text in texts():
        expected = library.encode(text, add_special_tokens=False).ids
        ids = codec.encode(text.encode())
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert codec.decode(ids).decode() == library.decode(expected, skip_special_tokens=False)


def test_pieces_fill_sequences_without_gaps(spark):
    library = Tokenizer.from_file(tokenizer_path(packing.VOCABULARY))
    placed = packing.pack_documents(odd_documents(spark)).collect()
    for doc, text in enumerate(ODD_TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = sorted((p for p in placed if p.doc_id == doc), key=lambda p: p.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert sum(p.length for p in pieces) == len(ids)
        assert all(p.length == packing.CAPACITY for p in pieces[1:])
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in pieces)
    ends = {}
    for p in sorted(placed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= packing.CAPACITY


def test_packed_sequences_hold_the_token_ids(spark):
    docs = odd_documents(spark)
    others = docs.selectExpr("cast(null as long) as doc_id", "text", "lang", "n_words", "spans")
    placed = packing.pack_documents(docs.union(docs).union(others)).collect()
    assert all(len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 for p in placed)
    assert len({(p.sequence_id, p.offset) for p in placed}) == len(placed)
    library = Tokenizer.from_file(tokenizer_path(packing.VOCABULARY))
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in ODD_TEXTS]
    assert sum(p.length for p in placed) == 3 * sum(sizes)


def test_plan_places_every_piece_in_few_bins():
    counts = {700: 3, 324: 3, 500: 2, 24: 2, 1024: 5}
    plan = packing.plan_bins(counts, 1024)
    # 5 full ones, 3 pairs of 700 and 324, and 500 + 500 + 24.
    assert plan[:, 3].max() < 10
    assert packing.fullest_combination({700: 1, 324: 1, 300: 1}, 1024) == {700: 1, 324: 1}


def test_counts_equal_greedy_longest_match():
    vocabulary = set(byte_tokens(tokenizer_path(token_counts.VOCABULARY)))
    longest = max(map(len, vocabulary))
    counter = token_counts.LongestMatchCounter(vocabulary)
    for word in {w for t in texts() for w in t.encode().split() if len(w) < 300}:
        left, pieces = b" " + word, 0
        while left:
            left = left[next(n for n in range(min(longest, len(left)), 0, -1) if left[:n] in vocabulary) :]
            pieces += 1
        assert counter.count(b" " + word) == pieces


def test_default_folder_comes_from_the_environment():
    assert tokenizer_path("a") == os.path.join(os.environ["TOKENIZER_DIR"], "a")
