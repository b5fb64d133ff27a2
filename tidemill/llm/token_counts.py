"""Exact token counts without materializing the tokens.

Texts are split into chunks that all run through the counting transducer in parallel. Each chunk gets a transition map
from its possible entry states to the exit state and token count. Composition of these maps is associative, so a
parallel scan combines the chunks of a text in a logarithmic number of steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tidemill.llm.arrays import lengths_to_offsets, concat_ranges
from tidemill.llm.automata import END_SYMBOL, START_STATE, Transducer
from tidemill.llm.batches import Columns, WorkerSingleton, map_batches
from tidemill.llm.documents import select_texts
from tidemill.llm.piece_transducer import PieceAutomaton
from tidemill.llm.words import to_code_points

# Prime, so that the chunk boundaries of a periodic text quickly cover every phase of the period.
_CHUNK_SIZE = 127
_LOOKBACK_CHARS = 20
_STATE_BITS = 32
# Contains repeated spaces, compatibility characters, a control character and a rare script. It fails to round-trip
# through a model that normalizes text or has no byte fallback.
_VALIDATION_TEXT = "  Two  \tspaces, ﬁne e\u0301 Ａ\n\x07 \U00010348 "


def count_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id``, the UTF-8 length ``n_bytes`` and the SentencePiece token count ``n_tokens`` for each row.

    ``model`` is a serialized BPE model with byte fallback, no normalization and no user-defined symbols. BOS and EOS
    tokens are not counted, and control token names are treated as ordinary text. A null or empty text has no tokens.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    if processor.decode(processor.encode(_VALIDATION_TEXT)) != _VALIDATION_TEXT:
        raise ValueError(
            "the model must have byte fallback and must leave text as it is"
        )
    if not all(
        score.is_integer() for score in processor.get_score(list(range(len(processor))))
    ):
        raise ValueError(
            "the scores of the pieces are not merge ranks, so this is no BPE model"
        )
    transducer = WorkerSingleton(documents.sparkSession, counting_transducer, model)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": sum_transducer_outputs(transducer.get(), texts),
        }

    return map_batches(
        select_texts(documents), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


def counting_transducer(model: bytes) -> Transducer:
    return Transducer(None, PieceAutomaton.from_model(model).follow)


def sum_transducer_outputs(transducer: Transducer, texts: pa.Array) -> np.ndarray:
    """Return the sum of the transducer's outputs for each text."""
    transducer.bound_memory()
    symbols, offsets = to_code_points(texts)
    lengths = np.diff(offsets)
    chunk_offsets = lengths_to_offsets(lengths // _CHUNK_SIZE + 1)
    chunks = np.full((chunk_offsets[-1], _CHUNK_SIZE), END_SYMBOL, np.int32)
    chunks.ravel()[concat_ranges(chunk_offsets[:-1] * _CHUNK_SIZE, lengths)] = symbols

    entry_keys, successors, outputs = _build_chunk_transitions(
        transducer, chunks, chunk_offsets[:-1]
    )
    totals = _compose_transitions(np.searchsorted(entry_keys, successors), outputs)
    return totals[
        np.searchsorted(entry_keys, chunk_offsets[:-1] << _STATE_BITS | START_STATE)
    ]


def _build_chunk_transitions(
    transducer: Transducer, chunks: np.ndarray, first_chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted entry keys (chunk index and state packed into one integer), their successors and their outputs.

    The last characters of a chunk almost always determine its exit state, so they are used to predict the next chunk's
    entry state. Mispredicted exit states are added as new entries until each chunk's map covers every exit state of
    the previous chunk. The end of a text maps to a sentinel larger than any entry key.
    """
    end_sentinel = len(chunks) << _STATE_BITS
    predicted_states = np.roll(
        _run(
            transducer, np.full(len(chunks), START_STATE), chunks[:, -_LOOKBACK_CHARS:]
        )[0],
        1,
    )
    predicted_states[first_chunks] = START_STATE
    pending_keys = np.arange(len(chunks)) << _STATE_BITS | predicted_states
    transitions = np.empty((3, 0), np.int64)
    while len(pending_keys):
        chunk_indices, states = np.divmod(pending_keys, 1 << _STATE_BITS)
        exit_states, outputs = _run(transducer, states, chunks[chunk_indices])
        successors = np.where(
            chunks[chunk_indices, -1] == END_SYMBOL,
            end_sentinel,
            (chunk_indices + 1) << _STATE_BITS | exit_states,
        )
        transitions = np.hstack((transitions, [pending_keys, successors, outputs]))
        pending_keys = np.setdiff1d(
            successors[successors != end_sentinel], transitions[0]
        )
    return tuple(transitions[:, np.argsort(transitions[0])])


def _run(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.zeros(len(states), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, outputs = transducer.step(states, symbols)
        totals += outputs
    return states, totals


def _compose_transitions(successors: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    """Sum the outputs from each entry to the end of its text by pointer jumping, doubling the span at every step."""
    end_index = len(successors)
    successors = np.append(successors, end_index)
    outputs = np.append(outputs, 0)
    while (successors != end_index).any():
        outputs = outputs + outputs[successors]
        successors = successors[successors]
    return outputs
