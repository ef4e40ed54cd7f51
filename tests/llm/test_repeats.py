"""Every repeated line and long passage is found to its true ends, wherever it stands."""

from __future__ import annotations

import random

from wattrise.llm.repeats import remove_passages, repeated_passages

SCHEMA = "doc_id bigint, text string"


def _words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choices("abcdefghij", k=r.randrange(2, 8))) for _ in range(n)]


def test_passages_inside_lines(spark):
    r = random.Random(4)
    passages = [_words(r, 51 + k) for k in range(12)]
    rows, planted = [], {}
    for k in range(120):
        own = _words(r, r.randrange(0, 150))
        if k % 2:
            at, passage = r.randrange(len(own) + 1), passages[k % 12]
            shown = [w.upper() + "," if k % 3 else w for w in passage]  # case and marks don't matter
            planted[k] = (len(" ".join(own[:at])), len(" ".join(own[:at] + shown)))
            own[at:at] = shown
        rows.append((k, " ".join(own)))
    documents = spark.createDataFrame(rows, SCHEMA)
    passages_found = repeated_passages(documents)
    found = {x.doc_id: x for x in passages_found.collect()}
    assert set(found) == {k for k in planted if k >= 12}
    for k, x in found.items():
        assert planted[k][0] <= x.start_char < x.end_char <= planted[k][1]
        assert x.kept_doc_id == k % 12 and x.n_words == 51 + k % 12
    assert repeated_passages(remove_passages(documents, passages_found)).collect() == []


def test_odd_documents(spark):
    long = " ".join(_words(random.Random(1), 80))
    rows = [(1, f"{long} {long}"), (2, None), (3, ""), (None, long), (4, "the " * 100), (5, long), (5, long)]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    # The second copy in document 1 and what follows the first 16 words in document 4 repeat, too.
    assert sorted((x.doc_id, x.start_char, x.end_char, x.kept_doc_id) for x in found) == [
        (1, len(long) + 1, 2 * len(long) + 1, 1),
        (4, 64, 399, 4),
        (5, 0, len(long), 1),
    ]
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_short_lines_and_copies_within_a_document(spark):
    r = random.Random(6)
    own = [" ".join(_words(r, 12)) for _ in range(6)]
    passage = " ".join(_words(r, 40))
    pasted = " ".join(f"{passage} between{k}" for k in range(50))
    rows = [(1, f"{own[0]}\nRead more here.\n{own[1]}"), (2, f"{own[2]}\n- READ more, here\n{own[3]}\n--\n{own[3]}"), (3, pasted)]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = repeated_passages(documents)
    texts = dict(rows)
    cut = sorted((x.doc_id, texts[x.doc_id][x.start_char : x.end_char], x.kept_doc_id) for x in found.collect())
    assert cut == [(2, "READ more, here", 1), (2, own[3], 2), *[(3, passage, 3)] * 49]
    assert repeated_passages(remove_passages(documents, found)).collect() == []
