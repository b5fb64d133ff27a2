from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan
from tidemill.llm.lines import apply_bitmaps, drop_common_lines, keep_bitmaps

MANY_LINES = "\n".join(
    "Menu" if i in (0, 63, 64, 700) else f"line {i}" for i in range(900)
)
ROWS = [
    (1, "menu\nÉté\n\nrare\nrare\nrare"),
    (2, " MENU\t\r\nété\n\nÉTé"),
    (3, "own\nMenu\n \nÉté\n\xa0menu\n"),
    (3, "own\nMenu\n \nÉté\n\xa0menu\n"),
    (4, MANY_LINES),
    (4, "menu\nunder the same id"),
    (None, "été\nmenu"),
    *EDGE_CASE_ROWS,
]


def reference_line_dedup(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    split_rows = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in split_rows:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, lines in split_rows:
        retained_lines = [
            line
            for line in lines
            if not normalize(line)
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.usefixtures("either_join")
def test_removes_common_lines_from_all_documents(spark):
    documents_df = create_documents_df(spark, ROWS)
    cleaned_df = apply_bitmaps(
        documents_df, keep_bitmaps(documents_df, min_documents=3)
    )
    assert_same_rows(cleaned_df, reference_line_dedup(ROWS, 3))
    assert not any(
        operator in physical_plan(cleaned_df)
        for operator in ("EvalPython", "InPandas", "InArrow")
    )


def test_bitmaps_omit_64_bit_words_with_no_dropped_lines(spark):
    bitmaps_df = keep_bitmaps(
        create_documents_df(spark, [(1, MANY_LINES), (2, "menu"), (3, "own")]),
        min_documents=2,
    )
    actual = {
        row.doc_id: [tuple(run) for run in row.bitmap] for row in bitmaps_df.collect()
    }
    assert actual == {1: [(0, 2**63 - 2), (0, ~1), (8, ~(1 << 60))], 2: [(0, ~1)]}


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    rows = [(5, "a\nMenu\nmenu"), (6, "menu\nb"), (7, "menu\n "), (8, None), (9, "")]
    expected = [(5, "a\nMenu"), (6, "b"), (8, None), (9, "")]
    assert_same_rows(
        drop_common_lines(create_documents_df(spark, rows), min_documents=3),
        with_conflicting_columns(expected),
    )
