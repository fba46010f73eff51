"""Forward and backward passes of a bidirectional GRU with attention pooling over word windows.

Each input concatenates a word embedding with one summed from the word's character n-grams. Both
directions are vectorized together: the first axis of their weights and states is the direction.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

PADDING_ID = 0


@dataclass(frozen=True)
class WordEncodings:
    """Embedding indices for the distinct words in a batch. ``PADDING_ID`` pads short windows.

    Word ``i`` uses word embedding row ``word_rows[i]``, and character n-gram embedding rows
    ``gram_rows[k]`` for every ``k`` where ``gram_owners[k]`` is ``i``.
    """

    word_rows: np.ndarray
    gram_owners: np.ndarray
    gram_rows: np.ndarray


class NetworkWeights(NamedTuple):
    """Weights or their gradients. ``heads`` projects a state to an attention score and a logit."""

    words: np.ndarray
    grams: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    heads: np.ndarray
    bias: np.ndarray


def init_network(
    word_priors: np.ndarray,
    gram_priors: np.ndarray,
    embedding_dim: int,
    hidden_dim: int,
    rng: np.random.Generator,
) -> NetworkWeights:
    """Initialize weights randomly, setting the first component of each embedding to its prior."""

    def init_embeddings(priors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            (priors, rng.normal(0, 0.01, (len(priors), embedding_dim - 1)))
        )

    weights = (
        init_embeddings(word_priors),
        init_embeddings(gram_priors),
        rng.normal(0, embedding_dim**-0.5, (2, 3 * hidden_dim, 2 * embedding_dim + 1)),
        rng.normal(0, 0.5 * hidden_dim**-0.5, (2, 3 * hidden_dim, hidden_dim)),
        rng.normal(0, 0.1, (2, 2, hidden_dim)),
        np.zeros(1),
    )
    return NetworkWeights(*(values.astype(np.float32) for values in weights))


def embed(network: NetworkWeights, encodings: WordEncodings) -> np.ndarray:
    """Build each word's input vector, with a trailing constant 1 for the gate biases.

    The padding vector is all zeros, so it leaves a zero hidden state unchanged.
    """
    word_vectors = network.words[encodings.word_rows]
    gram_sums = np.zeros_like(word_vectors)
    np.add.at(gram_sums, encodings.gram_owners, network.grams[encodings.gram_rows])
    vectors = np.column_stack(
        (
            word_vectors,
            np.tanh(gram_sums),
            np.ones(len(word_vectors), word_vectors.dtype),
        )
    )
    vectors[PADDING_ID] = 0
    return vectors


def compute_window_logits(
    network: NetworkWeights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return one logit per row of word ids. Rows must be right-padded and contain a word."""
    head_outputs = np.stack(
        [
            network.heads @ step[-1]
            for step in _iter_forward_steps(network, vectors, windows)
        ]
    )
    attention, token_logits = _compute_attention(head_outputs, windows)
    return (attention * token_logits).sum(axis=0) + network.bias


def compute_gradients(
    network: NetworkWeights,
    encodings: WordEncodings,
    windows: np.ndarray,
    labels: np.ndarray,
) -> NetworkWeights:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
    vectors = embed(network, encodings)
    inputs, reset, update, hidden_proj, candidate, states = map(
        np.stack, zip(*_iter_forward_steps(network, vectors, windows), strict=True)
    )
    prev_states = np.concatenate((np.zeros_like(states[:1]), states[:-1]))
    attention, token_logits = _compute_attention(network.heads @ states, windows)
    pooled = (attention * token_logits).sum(axis=0)

    d_logits = (sigmoid(pooled + network.bias) - labels.astype(pooled.dtype)) / len(
        labels
    )
    d_token_logits = attention * d_logits
    d_head_outputs = _stack_bidirectional(
        np.stack((d_token_logits * (token_logits - pooled), d_token_logits), axis=1)
    )
    d_states = network.heads.mT @ d_head_outputs

    # Derivatives of each state with respect to the input and hidden projections of its three gates.
    candidate_deriv = (1 - update) * (1 - candidate**2)
    reset_deriv = candidate_deriv * hidden_proj * reset * (1 - reset)
    update_deriv = (prev_states - candidate) * update * (1 - update)
    d_input_proj = np.concatenate((reset_deriv, update_deriv, candidate_deriv), axis=2)
    d_hidden_proj = np.concatenate(
        (reset_deriv, update_deriv, candidate_deriv * reset), axis=2
    )
    d_prev_state = np.zeros_like(states[0])
    for step in reversed(range(len(states))):
        d_states[step] += d_prev_state
        d_hidden_proj[step] *= np.concatenate([d_states[step]] * 3, axis=1)
        d_prev_state = (
            d_states[step] * update[step] + network.recurrent.mT @ d_hidden_proj[step]
        )
    d_input_proj *= np.concatenate([d_states] * 3, axis=2)

    embedding_dim = network.words.shape[1]
    d_inputs = _sum_directions(d_input_proj.mT @ network.inputs)
    d_vectors = _scatter_add_rows(
        windows.T.ravel(), d_inputs.reshape(windows.size, -1), len(vectors)
    )
    d_vectors[PADDING_ID] = 0
    d_gram_sums = d_vectors[:, embedding_dim:-1] * (
        1 - vectors[:, embedding_dim:-1] ** 2
    )
    return NetworkWeights(
        words=_scatter_add_rows(
            encodings.word_rows, d_vectors[:, :embedding_dim], len(network.words)
        ),
        grams=_scatter_add_rows(
            encodings.gram_rows, d_gram_sums[encodings.gram_owners], len(network.grams)
        ),
        inputs=(d_input_proj @ inputs).sum(axis=0),
        recurrent=(d_hidden_proj @ prev_states.mT).sum(axis=0),
        heads=(d_head_outputs @ states.mT).sum(axis=0),
        bias=d_logits.sum(keepdims=True),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def _iter_forward_steps(
    network: NetworkWeights, vectors: np.ndarray, windows: np.ndarray
):
    """Run both directions, yielding the inputs, gates and new hidden states at each time step."""
    hidden_dim = network.recurrent.shape[2]
    state = np.zeros((2, hidden_dim, len(windows)), vectors.dtype)
    for word_ids in _stack_bidirectional(windows.T):
        inputs = vectors.take(word_ids, axis=0)
        input_proj = network.inputs @ inputs.mT
        hidden_proj = network.recurrent @ state
        gates = sigmoid(input_proj[:, :-hidden_dim] + hidden_proj[:, :-hidden_dim])
        reset = gates[:, :hidden_dim]
        update = gates[:, hidden_dim:]
        candidate = np.tanh(
            input_proj[:, -hidden_dim:] + reset * hidden_proj[:, -hidden_dim:]
        )
        state = candidate + update * (state - candidate)
        yield inputs, reset, update, hidden_proj[:, -hidden_dim:], candidate, state


def _compute_attention(
    head_outputs: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    scores, token_logits = _sum_directions(head_outputs).swapaxes(0, 1)
    scores = np.where(windows.T == PADDING_ID, -np.inf, scores)
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0), token_logits


def _stack_bidirectional(by_position: np.ndarray) -> np.ndarray:
    return np.stack((by_position, by_position[::-1]), axis=1)


def _sum_directions(by_step: np.ndarray) -> np.ndarray:
    return by_step[:, 0] + by_step[::-1, 1]


def _scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    sums = [np.bincount(indices, column, size) for column in rows.T]
    return np.column_stack(sums).astype(rows.dtype)
