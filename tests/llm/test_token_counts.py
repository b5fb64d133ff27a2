from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, load_sample_rows
from tests.support import assert_same_rows
from tidemill.llm import automata
from tidemill.llm.piece_transducer import PieceAutomaton
from tidemill.llm.token_counts import count_tokens, sum_transducer_outputs
from tidemill.llm.tokenizer_files import PIECE_BPE_FILE, read_tokenizer


def apply_bpe_merges(text, ranks):
    symbols = list(text)
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        index = min(merges)[1]
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(0, 5), min_size=4
    ),
    st.lists(st.text("ab", min_size=5, max_size=40), min_size=1, max_size=8),
)
@settings(deadline=None, max_examples=80)
def test_token_counts_match_reference_bpe_for_arbitrary_ranks(merges, texts):
    ranks, texts = merges | {"a": 9, "b": 9}, [*texts, texts[0] * 9]
    transducer = automata.Transducer(
        None, PieceAutomaton(ranks, leading_space=False).follow
    )
    assert sum_transducer_outputs(transducer, pa.array(texts)).tolist() == [
        len(apply_bpe_merges(text, ranks)) for text in texts
    ]


def test_transition_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(automata, "_MAX_TRANSITIONS", 1)
    transducer = automata.Transducer(
        None, PieceAutomaton({"a": 1, "b": 1, "aa": 0}, leading_space=False).follow
    )
    assert [
        sum_transducer_outputs(transducer, pa.array([text]))[0]
        for text in ("baab", "a" * 1_001, "bé")
    ] == [3, 501, 3]


def test_token_counts_match_sentencepiece(spark):
    model = read_tokenizer(PIECE_BPE_FILE)
    rng = random.Random(1)
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    random_texts = [
        "".join(tokenizer.id_to_piece(rng.sample(range(259, end_id), 30)))
        for end_id in (400, 3_000, 32_000) * 60
    ]
    repetitive_texts = ["x" + " " * 3_000, "-" * 2_001, "ha" * 900]
    rows = [
        *load_sample_rows(),
        *EDGE_CASE_ROWS,
        *enumerate(random_texts + repetitive_texts, start=10_000),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(create_documents_df(spark, rows), model), expected)
