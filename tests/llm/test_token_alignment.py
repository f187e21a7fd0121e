"""Two tokenizers' tokens lined up, against a plain search over all pairs of tokens."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridspan.llm import byte_ids, token_alignment
from gridspan.llm.perfect_hash import PerfectHash
from gridspan.llm.trees import merge_tree
from gridspan.llm.vocabulary import byte_letters, tokenizer_path
from tests.llm.helpers import ODD_TEXTS, no_documents, odd_documents


def plain_tokens(text):
    """(id, bytes) of both tokenizers, straight from the libraries; nothing if bytes are changed."""
    library = Tokenizer.from_file(tokenizer_path(token_alignment.BYTE_VOCABULARY))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(token_alignment.PIECE_VOCABULARY))
    letters = {c: b for b, c in byte_letters().items()}
    a = [(i, bytes(letters[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        name = pieces.id_to_piece(i)
        b.append((i, bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    same = b"".join(t for _, t in a) == whole and b"".join(t for _, t in b) == whole
    return (a, b) if text and same else ([], [])


def plain_links(a, b):
    ends = []
    for tokens in (a, b):
        at, found = 0, []
        for _, token in tokens:
            at += len(token)
            found.append(at)
        ends.append(found)
    return ends, [(x[0], y[0]) for x, i in zip(a, ends[0]) for y, j in zip(b, ends[1]) if i == j]


def written(a, b, ends):
    common = sorted(set(ends[0]) & set(ends[1]))
    groups, before = [], 0
    for end in common:
        parts = [",".join(str(t[0]) for t, e in zip(tokens, found) if before < e <= end) for tokens, found in ((a, ends[0]), (b, ends[1]))]
        groups.append("|".join(parts))
        before = end
    return ";".join(groups)


def test_equals_a_plain_search(spark):
    draw = random.Random(5)
    # Made up: texts that one tokenizer changes, special tokens as text, and random letters.
    made = ["a▁b", "<s> and </s> <unk>", "tabs\tand\r\nlines  ", " led by a space", "a\0b", "é ﬁ ½"]
    made += ["".join(draw.choice("abcdeinth '.\né漢😀") for _ in range(150)) for _ in range(20)]
    texts = ODD_TEXTS + made + made[:3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    rows = {r.doc_id: r for r in token_alignment.align_tokens(docs.repartition(7)).collect()}
    assert set(rows) == set(range(len(texts)))
    tokens = [plain_tokens(t or "") for t in texts]
    links = [plain_links(a, b) for a, b in tokens]
    counts = Counter(pair for _, found in links for pair in found)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for i, ((a, b), (ends, found)) in enumerate(zip(tokens, links)):
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(found)), texts[i]
        assert row.groups == written(a, b, ends)
        assert row.n_groups == (row.groups.count(";") + 1 if a else 0)
        assert row.count_sum == sum(counts[p] for p in found)
        assert row.n_best == sum(counts[p] == highest[p[1]] for p in found)


def test_no_rows_and_only_texts_without_tokens(spark):
    assert token_alignment.align_tokens(no_documents(spark)).collect() == []
    row = token_alignment.align_tokens(odd_documents(spark).where("text is null")).first()
    assert (row.n_a, row.n_b, row.count_sum, row.groups) == (0, 0, 0, "")


def test_query_hashes_the_groups(spark, scratch_dir):
    odd_documents(spark).write.parquet(f"{scratch_dir}/documents.parquet")
    groups = {r.doc_id: r.groups for r in token_alignment.align_tokens(odd_documents(spark)).collect()}
    for row in token_alignment.aligned_documents(spark, scratch_dir).collect():
        text = groups[row.doc_id]
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_vectors_of_many_parts_add_up(spark):
    rows = [(i, np.array([1, i], dtype=np.int64).tobytes()) for i in range(70)]
    parts = spark.createDataFrame(rows, "part long, counts binary")
    total = merge_tree(parts, token_alignment.add_counts, fan_in=5)
    assert np.frombuffer(total.counts, dtype=np.int64).tolist() == [70, 69 * 35]
    assert merge_tree(parts.limit(0), token_alignment.add_counts) is None


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_is_minimal_and_knows_its_keys(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 40, n, dtype=np.uint64))
    table = PerfectHash(np.concatenate([keys, keys[:10]]))
    assert sorted(table.places(keys).tolist()) == list(range(len(keys)))
    others = np.setdiff1d(keys + np.uint64(1), keys)
    assert (table.places(others) == -1).all()


@pytest.mark.parametrize("space", [" ", "\n"])
def test_white_space_of_any_length(space):
    path = tokenizer_path(token_alignment.BYTE_VOCABULARY)
    text = "a<|endoftext|>" + space * 2_000_000 + "b " + space * 300
    for plain in (False, True):
        library = Tokenizer.from_file(path)
        library.encode_special_tokens = plain
        ids = np.frombuffer(byte_ids.ByteIds(path, plain).encode(text.encode()), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
