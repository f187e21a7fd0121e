"""Every operator returns a row per document, whatever its text, and nothing for an empty table."""

import pytest

from gridspan.llm import (
    bpe,
    fertility,
    language_id,
    licenses,
    packing,
    personal_data,
    shingle_join,
    token_counts,
    weak_labels,
)
from tests.llm.helpers import ODD_TEXTS, no_documents, odd_documents

OPERATORS = {
    "bpe": bpe.encode_decode,
    "fertility": lambda d: fertility.judge(fertility.measure(d, keep=["doc_id", "lang"])),
    "language": lambda d: language_id.identify(d, language_id.train(d)),
    "licenses": licenses.scan_licenses,
    "packing": packing.pack_documents,
    "personal data": personal_data.find_personal_data,
    "masking": personal_data.mask_personal_data,
    "shingles": shingle_join.similar_groups,
    "counts": token_counts.count_tokens,
    "classifier": lambda d: weak_labels.score(d, weak_labels.train(d)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_no_rows(spark, name):
    rows = OPERATORS[name](odd_documents(spark)).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    assert OPERATORS[name](no_documents(spark)).collect() == []
