"""Tests for toxicity scoring and filtering. The insults are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tidemill.llm.lexicon import NO_MATCH, LexiconMatcher, allowed_edits
from tidemill.llm.mentions import ContextWeights, Lexicon, MentionFinder
from tidemill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LEXICON = Lexicon(("zorkwit", "quaggle", "yexx*"), harmless=("quiggle",))
WORDS = st.lists(st.text("abé", min_size=1, max_size=11), min_size=1, max_size=12)


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@given(WORDS, WORDS)
@settings(deadline=None, max_examples=60)
def test_lexicon_matcher_matches_reference_edit_distance(terms, words):
    words += [term[:2] + term[3:] for term in terms] + [term + "a" for term in terms]
    words += [
        prefix + term[offset:]
        for term in terms
        for prefix, offset in (("", 1), ("z", 0), ("z", 1), ("zz", 0))
    ]

    def min_edit_distance(word):
        distances = {term: edit_distance(word, term) for term in terms}
        return min(
            (
                edits
                for term, edits in distances.items()
                if edits <= allowed_edits(term)
            ),
            default=NO_MATCH,
        )

    assert LexiconMatcher(terms).distances(pa.array(words)).tolist() == [
        min_edit_distance(word) for word in words
    ]


def test_mention_weight_depends_on_context_and_spelling():
    context = ContextWeights()
    expected_weights = {
        "What a ZORKWIT!": 1,
        "such yexxery": context.per_edit,
        "what a z0rkwit": context.per_edit,
        "you zorkwit": context.addressed,
        '"you zorkwit"': context.quoted,
        "a sign with «quaggle» on it": context.quoted,
        '"fine" quaggle "fine"': 1,
        'a 5" nail\nquaggle, a 6" nail': 1,
        "the word quaggle": context.reported,
    }
    mentions = MentionFinder(LEXICON, context).find(
        pa.array([*expected_weights, "a quiggle", "you", ""])
    )
    assert mentions.rows.tolist() == list(range(len(expected_weights)))
    assert mentions.weights.tolist() == pytest.approx(list(expected_weights.values()))


def test_wrong_first_letter_or_inner_punctuation_counts_as_edit():
    # These misspellings are made up for the test.
    cases = {
        "a 2orkwit": [("2orkwit", 1)],
        "an orkwit, a squaggle": [("orkwit", 1), ("squaggle", 1)],
        "(z*rkwit)": [("z*rkwit", 1)],
        "well,ZORKW!T's qua…gle!": [("zorkw!t", 1), ("qua…gle", 1)],
        "a bl*ther!kite": [("bl*ther!kite", 2)],
        "quaggle-zorkwit z*orkwit": [("quaggle", 0), ("zorkwit", 0), ("orkwit", 1)],
        "z* rkwit z*rkw!t quag-gle yexxel's": [],
    }
    finder = MentionFinder(
        Lexicon((*LEXICON.terms, "blitherskite"), harmless=("quag-gle", "yexxel")),
        ContextWeights(),
    )
    mentions = finder.find(pa.array(list(cases)))
    expected = [
        (row, *mention)
        for row, row_mentions in enumerate(cases.values())
        for mention in row_mentions
    ]
    assert (
        list(
            zip(
                mentions.rows,
                mentions.spellings.to_pylist(),
                mentions.edits,
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.usefixtures("either_join")
def test_drop_toxic_removes_abuse_and_keeps_quotations_and_edge_cases(spark):
    clean_rows = [(1, 'They wrote "you zorkwit" on the wall.'), *EDGE_CASE_ROWS]
    toxic_rows = [
        (2, "you zorkwitt"),
        (3, "quaggle, quaggle"),
        (None, "you yexxer"),
        (9012, "you quaggle"),
    ]
    assert_same_rows(
        drop_toxic(
            create_documents_df(spark, clean_rows + toxic_rows), ToxicityModel(LEXICON)
        ),
        with_conflicting_columns(clean_rows),
    )


def test_fit_learns_lexicon_despite_near_duplicates_and_noisy_labels(spark):
    rng = random.Random(1)
    insults = ["zorkwit", "quaggle", "chuzz", "jabbock"]
    insult_pairs = [rng.sample(insults, 2) for _ in range(32)] + [
        [f"yexx{n}er", f"yexx{n}ing"] for n in range(8)
    ]
    texts = [
        generate_words(n, 60) + (insult_pairs[n] if n < 40 else []) for n in range(400)
    ]
    texts += [[*texts[0], str(n)] for n in range(15)]
    documents_df = create_documents_df(
        spark, [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]
    )
    labels = [(n, int(n < 40 or n >= 400)) for n in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (9001, 0),
        (9002, None),
    ]
    model = fit_toxicity(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert set(model.lexicon.terms) == {*insults, "yex*", "yexx*"}
    unseen_df = create_documents_df(
        spark,
        [
            (1, "you zorkw1t and quagle"),
            (2, "yexxous yexxage"),
            (3, None),
            (4, "a calm day"),
        ],
    )
    assert {
        row.doc_id
        for row in score_toxicity(unseen_df, model).where("score >= 0.7").collect()
    } == {1, 2}
