"""The mix takes exactly what was planned, from disjoint blocks, in fair and repeatable shards."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from gridspan.llm import mixing
from tests.llm.helpers import no_documents


def documents(spark, sizes):
    """Made-up texts: (source, words) per document."""
    rows = [(i, None if n is None else "\tw" * n + " ", s, 9) for i, (s, n) in enumerate(sizes)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start int")


@pytest.fixture(scope="module")
def corpus():
    draw = np.random.default_rng(2)
    sizes = [(str(s), int(n)) for s, n in zip(draw.choice(["web", "book", "code"], 900, p=[0.7, 0.2, 0.1]), draw.integers(0, 60, 900))]
    return [*sizes, (None, 50), (None, None), ("tiny", 1), ("empty", 0), ("empty", None), ("book", 5000)]


def test_targets_stop_at_twice_the_size():
    assert mixing.share_out([100, 100, 100], [3, 1, 2], 450) == [200.0, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.share_out([10, 1000], [3, 1], 1515) == [20.0, 1495.0]
    assert mixing.share_out([0, 10], [3, 1], 15) == [0.0, 15.0]
    assert mixing.share_out([], [], 0) == []


def test_every_source_gets_its_words(spark, corpus):
    lined = mixing.line_up(documents(spark, corpus).repartition(6))
    pieces, sources = mixing.mix(lined, block_words=64, shard_blocks=16)
    rows = pieces.collect()
    assert [s.name for s in sources] == ["book", "code", "empty", "tiny", "web", None]
    taken = Counter()
    copies = defaultdict(list)
    for r in rows:
        taken[r.source_number] += r.words
        copies[r.doc_id, r.copy] += range(r.first_word, r.first_word + r.words)
        assert r.words > 0
    assert [taken[i] for i in range(len(sources))] == [round(s.target) for s in sources]
    # No copy holds a word twice, and none holds words the document doesn't have.
    for (doc, copy), words in copies.items():
        assert len(set(words)) == len(words) and max(words) < corpus[doc][1] and copy < 2
    # Places of a shard are gapless, and shards resemble the whole mix.
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert len(shards) > 10
    whole = taken[4] / sum(taken.values())
    for held in shards.values():
        assert sorted(r.place for r in held) == list(range(len(held)))
        assert abs(sum(r.words for r in held if r.source_number == 4) / sum(r.words for r in held) - whole) < 0.45


def test_reruns_agree_whatever_the_partitions(spark, corpus):
    runs = []
    for parts in (2, 9):
        pieces, _ = mixing.mix(mixing.line_up(documents(spark, corpus).repartition(parts)), block_words=64, shard_blocks=16)
        runs.append(sorted(map(tuple, pieces.collect())))
    assert runs[0] == runs[1]


def test_places_do_not_depend_on_buckets(spark, corpus, monkeypatch):
    whole = sorted(map(tuple, mixing.line_up(documents(spark, corpus)).fillna("-").collect()))
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 50)
    assert sorted(map(tuple, mixing.line_up(documents(spark, corpus)).fillna("-").collect())) == whole
    ends = {}
    for _, source, size, start in sorted(whole, key=lambda r: (r[1], r[3], r[3] + r[2])):
        assert start == ends.get(source, 0)
        ends[source] = start + size


def test_tree_deals_out_everything_once():
    tree = mixing.SplittingTree([500, 0, 37, 1200], 23, seed=4)
    reached = np.zeros(4, dtype=np.int64)
    sizes = []
    for shard in range(23):
        first, n = tree.shard(shard)
        assert (first == reached).all()
        reached = first + n
        sizes.append(n.sum())
    assert reached.tolist() == [500, 0, 37, 1200] and max(sizes) - min(sizes) <= 1


def test_query_returns_every_document(spark, scratch_dir, corpus):
    documents(spark, [*corpus, *corpus[:1]]).write.parquet(f"{scratch_dir}/documents.parquet")
    out = mixing.mixed_documents(spark, scratch_dir).toPandas()
    assert sorted(out.doc_id) == list(range(len(corpus) + 1))
    assert (out.taken <= 2 * out["size"]).all() and out.target.notna().all()
    for (_, target), group in out.groupby(["source_size", "target"]):
        assert group.taken.sum() == round(target)


def test_no_documents(spark, scratch_dir):
    no_documents(spark).selectExpr("doc_id", "text", "lang as source").write.parquet(f"{scratch_dir}/documents.parquet")
    assert mixing.mixed_documents(spark, scratch_dir).collect() == []
