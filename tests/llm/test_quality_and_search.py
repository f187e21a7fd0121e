import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspan.llm import fertility, language_id, licenses, nearest, personal_data, shingle_join, weak_labels


def labelled(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    return docs, spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")


def test_classifier_agrees_with_labels_it_never_saw(spark, data_root):
    docs, labels = labelled(spark, data_root)
    scored = weak_labels.score(docs, weak_labels.train(docs), keep=["doc_id"]).join(labels, "doc_id").collect()
    good = [r.kept for r in scored if r.quality == 1]
    bad = [r.kept for r in scored if r.quality == 0]
    assert np.mean(good) >= 0.97
    assert np.mean(bad) <= 0.2


def test_texts_to_fit_on_are_not_crowded_out(spark):
    texts = [None] * 3000 + [" "] * 3000 + ["the same text"] * 1000 + [f"text {i}" for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    picked = [r.text for r in weak_labels.fitting_order(docs, "text", "doc_id", 200).where("fit_order >= 0").collect()]
    assert 200 <= len(picked) <= 350
    assert len(set(picked)) >= 100
    assert not {None, " "} & set(picked)


def test_words_are_judged_to_their_end():
    """The blob is made up."""
    shares, _ = weak_labels.TextFeatures()(b"x" * 70 + b"9$Q/" * 30 + b" " + b"A" * 70 + b"a " + b"word" * 20 + b"!")
    assert (shares["plain_words"], shares["shouting"], shares["exclamations"]) == (1 / 3, 0, 1 / 3)


def test_scripts_without_spaces_are_judged_part_by_part():
    text = "他在2023年3月去了北京，然后回家。" * 5 + "真的！"
    shares, _ = weak_labels.TextFeatures()(text.encode())
    assert shares["plain_words"] > 0.9
    assert 0 < shares["exclamations"] < 0.1


def test_language_of_held_out_documents(spark, data_root):
    docs, _ = labelled(spark, data_root)
    found = language_id.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] >= 0.98


def test_letters_of_all_planes_make_words():
    words = language_id.words_of("😀 \U0001e900\U0001e922 \U00020000\U00020001, a".encode())
    names = [*language_id.SCRIPTS, "other"]
    assert list(zip(words.starts, words.ends, strict=True)) == [(2, 4), (5, 7), (9, 10)]
    assert [names[s] for s in words.scripts] == ["other", "han", "latin"]


def test_repeated_words():
    words = [b"%d" % i for i in range(8)]
    assert fertility.base_measures(b"", [*words, b"x", *words])[3] == 16
    assert fertility.base_measures(b"", [*words, b"x", *words[:7]])[3] == 0


def test_personal_data_equals_plain_patterns():
    """Texts are made up from the characters that matter."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "ip":
            return all(int(p) <= 255 for p in text.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and personal_data.luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choice("01234 5-6.789@+a.b(") for _ in range(120))
        expected = {(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])}
        assert {s for s in personal_data.find_spans(text) if s[0] in patterns} == expected


def test_masking_and_added_kinds():
    """The login, account and address are made up."""
    text = "IBAN: GB82 WEST 1234 5698 7654 32, 12 Baker Street, a@b.example"
    assert personal_data.mask(text, personal_data.find_spans(text)) == "IBAN: [ACCOUNT], [STREET], [EMAIL]"


def test_accounts_end_where_their_country_says():
    """The accounts are made up."""
    number = "GB82 WEST 1234 5698 7654 32"
    for text in (f"IBAN {number} BIC WESTGB2L", f"IBAN number: {number}", f"pay to {number} 2024", f"IBAN{number}X"):
        assert [text[a:b] for k, a, b in personal_data.find_spans(text) if k == "account"] == [number]
    for text in (f"IBAN {number[:-1]}3", f"X{number}", f"{number}X"):
        assert not [s for s in personal_data.find_spans(text) if s[0] == "account"]


def test_passwords_of_usual_length():
    """The passwords are made up."""
    texts = {
        "password = hunter2024 and more": "hunter2024",
        "Password: Tr0ub4dor&3.": "Tr0ub4dor&3",
        """{"passwd": "two words", "user": "a"}""": "two words",
        "client_secret='s3cr\\'et!'": "s3cr\\'et!",
        "password=9f84c612aa5cba46ca he": "9f84c612aa5cba46ca",
        """password: "abc", "user": "someone12" """: None,
        "password: required for all": None,
        "token: hunter2024": None,
    }
    for text, value in texts.items():
        found = [text[a:b] for k, a, b in personal_data.find_spans(text) if k == "secret"]
        assert found == ([value] if value else [])


def test_license_places(spark):
    texts = ["Used Under the MIT License, and under the MIT license.", "CC BY-NC 4.0", "GNU General Public License, version 3", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word) == (10, 2, 1, 6)
    assert [rows[i].base_labels for i in range(4)] == ["mit", "cc-by-nc", "", ""]
    assert rows[2].labels == "gpl-3"


def test_headers_of_source_files(spark):
    header = (
        "# modify it under the terms of the GNU {} Public License as published by\n"
        "# the Free Software Foundation; {} of the License, or\n# (at your option) any later version."
    )
    cases = [
        ("General", "either version 2", "gpl-2"),
        ("General", "version 2", "gpl-2"),
        ("General", "either version 3", "gpl-3"),
        ("Library General", "either version 2", "lgpl-2"),
        ("Lesser General", "either version 2.1", "lgpl-2.1"),
        ("Lesser General", "either version 3", "lgpl-3"),
        ("Affero General", "either version 3", "agpl-3"),
    ]
    docs = [(i, header.format(family, version)) for i, (family, version, _) in enumerate(cases)]
    found = licenses.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {i: label for i, (*_, label) in enumerate(cases)}


def test_groups_equal_brute_force(spark):
    draw = random.Random(5)
    words, texts = [f"w{i}" for i in range(300)], {}
    for size in (2, 9, 25, 60, 200):
        base = draw.choices(words, k=size)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                copy[draw.randrange(size)] = draw.choice(words)
            texts[len(texts) * 7 % 101] = " ".join(copy)
    sets = {i: {tuple(t.split()[k : k + 3]) for k in range(max(1, len(t.split()) - 2))} for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in texts}


def test_ngrams_are_shuffled_once(spark):
    sets = spark.createDataFrame([], "doc_id long, n_shingles long, lowest array<long>, folded array<long>")
    plan = shingle_join.prefixes(sets, 90)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(gram#", plan)) == 1


@pytest.mark.parametrize("scale", [1, 1e22, 1e-25])
def test_neighbours_against_brute_force(spark, scale):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(600, 8)) * scale).astype(np.float32)
    vectors[100:130] = vectors[0]  # copies of a query
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = table.where("vec_id % 100 = 0")
    found = nearest.nearest(table, queries.union(queries.limit(2)), shard_rows=200).collect()
    assert len(found) == 60
    hits = 0
    for query in range(0, 600, 100):
        away = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], away[[r.vec_id for r in mine]], rtol=1e-12, atol=0)
        # Nearest first, and of equally near ones the smaller id.
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        away[query] = np.inf
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(600), away))[:10].tolist()))
    assert hits >= 54
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == list(range(100, 110))
    assert nearest.nearest(table.limit(0), table).collect() == []


def measured_texts(spark, good, junk, junk_copies=1, lang="en", n_words=200):
    """Made-up measures of ordinary texts, and of junk that the tokenizer cuts into short pieces and marks."""
    draw = random.Random(4)
    rows = []
    for i in range(good + junk):
        bad = i >= good
        row = (
            lang,
            "latin",
            i,
            n_words,
            0,
            draw.gauss(1.6 if bad else 4.2, 0.1),
            0.0,
            draw.gauss(0.4 if bad else 0.06, 0.01),
            draw.gauss(3.0, 0.1),
        )
        rows += [(bad, *row)] * (junk_copies if bad else 1)
    names = "junk boolean, lang string, script string, text_hash long, n_words long, n_repeat_words long"
    return spark.createDataFrame(rows, f"{names}, {', '.join(f'{c} double' for c in fertility.BANDS)}")


def kept_shares(measured):
    rows = fertility.judge(measured).groupBy("junk").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    return {r.junk: r.kept for r in rows}


def test_much_junk_does_not_widen_the_band(spark):
    assert kept_shares(measured_texts(spark, good=200, junk=100)) == {False: 1.0, True: 0.0}
    assert kept_shares(measured_texts(spark, good=200, junk=1, junk_copies=900)) == {False: 1.0, True: 0.0}


def test_few_texts_are_judged_by_larger_groups(spark):
    common = measured_texts(spark, good=200, junk=0)
    long = measured_texts(spark, good=0, junk=1, n_words=50_000)
    rare = measured_texts(spark, good=0, junk=1, lang="fy")
    assert kept_shares(common.union(long).union(rare)) == {False: 1.0, True: 0.0}


@pytest.mark.parametrize("cue", ["token=", "password=", "secret:", "iban ", "a@", "+1 ", "://a:b", '"password="', "1.1.", "api_key='"])
def test_repeated_cues_take_linear_time(cue):
    """A megabyte of one cue; quadratic time would take hours."""
    start = time.monotonic()
    personal_data.find_spans(cue * (1_000_000 // len(cue)))
    assert time.monotonic() - start < 30


def test_secrets_behind_runs_that_are_none():
    """The secrets are made up."""
    text = "token=token=abcdefghijklmnop password=password=abcdef password='x1y2z3 4' token: 0123456789abcdefXY"
    found = [text[a:b] for k, a, b in personal_data.find_spans(text) if k == "secret"]
    assert found == ["x1y2z3 4", "0123456789abcdefXY"]


#: Openings and names of licenses, with their labels.
LICENSE_TEXTS = {
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "boost",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "Permission is hereby granted, free of charge, to all": "",
    "// SPDX-License-Identifier: MIT": "mit",
    "# SPDX-License-Identifier: Apache-2.0": "apache-2",
    "It is under the GPLv3.": "gpl-3",
    "GNU Affero General Public License version 1": "",
    "GNU Affero General Public License, version 3": "agpl-3",
    "gplv3 gplv3 under the mit license": "gpl-3,mit",
}


def test_licenses_do_not_depend_on_other_texts(spark):
    own = [(i, t) for i, t in enumerate(LICENSE_TEXTS)]
    # Made up: texts that make other words of the notices the rarest.
    words = sorted({w for n in licenses.NAMES + licenses.NOTICES for w in n.phrase.split()})
    for others in ([], [w for w in words for _ in range(3)], [" ".join(words[::2])] * 20, [" ".join(words[1::2])] * 20):
        docs = spark.createDataFrame([*own, *((1000 + i, t) for i, t in enumerate(others))], "doc_id long, text string")
        rows = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
        assert [rows[i] for i, _ in own] == list(LICENSE_TEXTS.values())


def test_licenses_equal_a_plain_phrase_search(spark):
    draw = random.Random(8)
    notices = [n for n in licenses.NAMES + licenses.NOTICES if not n.version]
    vocabulary = [n.phrase for n in notices] + sorted({w for n in notices for w in n.phrase.split()})
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 12))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.scan_licenses(docs).collect():
        text = f" {texts[r.doc_id]} "
        found = {n.label for n in notices if f" {n.phrase} " in text}
        assert found <= set(r.labels.split(",")) | {""} and set(r.base_labels.split(",")) - {""} == {
            n.label for n in licenses.NAMES if f" {n.phrase} " in text}
        assert r.n_base == sum(len(re.findall(f"(?= {n.phrase} )", text)) for n in licenses.NAMES)
