from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from playlog.llm import jobs
from playlog.llm.exact_dedup import exact_duplicates
from playlog.sources.tables import read_table


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for n, i in enumerate(sorted(ids, key=lambda i: (i is None, i))):
            out.append((i, keep, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, exact_duplicates(odd_docs).collect()), key=repr) == expected(rows)
    assert exact_duplicates(no_docs).count() == 0


def test_documents_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, small_dir, "documents").collect()]
    assert sorted(map(tuple, jobs.exact_duplicate_documents(spark, small_dir).collect()), key=repr) == expected(rows)


def test_no_python_in_plan(odd_docs):
    plan = exact_duplicates(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
