"""A linear-chain conditional random field (CRF) for BIO span tagging.

The score of a tag sequence is the sum of each token's feature weights for its tag and the
transition weights between consecutive tags. Every sequence implicitly starts and ends with an
``OUTSIDE`` token. Sequences are concatenated and processed as a vectorized batch.
"""

from typing import NamedTuple

import numpy as np

from serialis.llm.batches import find_runs

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_MINIBATCH_SIZE = 64


def _forced_outside_mask(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of tokens whose optimal tag is ``OUTSIDE`` regardless of neighbouring tags."""
    max_incoming_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
    max_outgoing_gain = (transitions - transitions[OUTSIDE]).max(axis=1)
    upper_bounds = [
        emissions[:, tag] + max_incoming_gain[tag] + max_outgoing_gain[tag]
        for tag in (BEGIN, INSIDE)
    ]
    return np.maximum(*upper_bounds) < emissions[:, OUTSIDE]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for each sequence, given per-token emission scores.

    Tokens forced to ``OUTSIDE`` split a sequence into runs that are decoded independently. The
    result is the same, but a long text needs only as many iterations as its longest ambiguous run.
    """
    starts, stops = find_runs(~_forced_outside_mask(emissions, transitions), offsets)
    backpointers = np.zeros(emissions.shape, np.int8)
    tags = np.zeros(len(emissions), np.int8)
    positions = starts
    active_stops = stops
    scores = transitions[OUTSIDE] + emissions[starts]
    while len(positions):
        is_last = positions + 1 == active_stops
        tags[positions[is_last]] = (scores[is_last] + transitions[:, OUTSIDE]).argmax(
            axis=1
        )
        path_scores = scores[~is_last][:, :, None] + transitions
        positions = positions[~is_last] + 1
        active_stops = active_stops[~is_last]
        backpointers[positions], scores = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + emissions[positions],
        )

    positions = stops - 1
    while (is_active := positions > starts).any():
        positions = positions[is_active] - 1
        starts = starts[is_active]
        tags[positions] = backpointers[positions + 1, tags[positions + 1]]
    return tags


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, token_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the tag marginals at each position and the expected count of each transition.

    Each row is one sequence, right-padded with at least one padding position.
    """
    potentials = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    potentials[~token_mask] = outside_one_hot = np.eye(len(TAGS))[OUTSIDE]
    exp_transitions = np.exp(transitions)
    length = token_mask.shape[1]
    alpha = np.tile(outside_one_hot, (*token_mask.shape, 1))
    beta = potentials.copy()
    for t in range(1, length):
        forward = alpha[:, t - 1] @ exp_transitions * potentials[:, t - 1]
        alpha[:, t] = forward / forward.sum(axis=1, keepdims=True)
        backward = (
            beta[:, length - t] @ exp_transitions.T * potentials[:, length - t - 1]
        )
        beta[:, length - t - 1] = backward / backward.sum(axis=1, keepdims=True)
    pair_marginals = alpha[..., None] * exp_transitions * beta[..., None, :]
    pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)
    return pair_marginals.sum(axis=2), pair_marginals[_transition_mask(token_mask)].sum(
        axis=0
    )


def _transition_mask(token_mask: np.ndarray) -> np.ndarray:
    """Return a mask of positions with an incoming transition: all tokens and the first padding."""
    return np.arange(token_mask.shape[1]) <= token_mask.sum(axis=1, keepdims=True)


class LinearChainCRF(NamedTuple):
    """CRF parameters: per-tag feature weights and tag-to-tag transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Score each token for each tag. ``features`` has one row of ids per feature template."""
        scores = np.zeros((*features.shape[1:], len(TAGS)), self.weights.dtype)
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for the sequences delimited by ``offsets``."""
        return viterbi(self.emissions(features), self.transitions, offsets)


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    feature_count: int,
    epochs: int = 6,
    learning_rate: float = 0.25,
    weight_decay: float = 0.002,
) -> LinearChainCRF:
    """Deterministically fit a CRF to the tagged sequences delimited by ``starts`` and ``stops``.

    Uses AdaGrad to maximize the L2-regularized conditional log-likelihood.
    """
    model = LinearChainCRF(
        np.zeros((feature_count, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    )
    accumulators = [np.full_like(param, 1e-2) for param in model]
    length_order = np.argsort(stops - starts, kind="stable")
    batches = np.array_split(length_order, len(starts) // _MINIBATCH_SIZE + 1)
    rng = np.random.default_rng(0)
    one_hot = np.eye(len(TAGS))
    for index in rng.permutation(len(batches) * epochs if len(starts) else 0):
        batch = batches[index % len(batches)]
        positions = starts[batch, None] + np.arange((stops - starts)[batch].max() + 1)
        token_mask = positions < stops[batch, None]
        positions = np.where(token_mask, positions, 0)
        feature_ids, targets = (
            features[:, positions],
            one_hot[np.where(token_mask, tags[positions], OUTSIDE)],
        )

        marginals, expected_counts = forward_backward(
            model.emissions(feature_ids), model.transitions, token_mask
        )
        errors = np.tile((targets - marginals)[token_mask].T, len(feature_ids))
        tag_grads = [
            np.bincount(feature_ids[:, token_mask].ravel(), error, feature_count)
            for error in errors
        ]
        transition_mask = _transition_mask(token_mask)
        observed_counts = (
            np.roll(targets, 1, axis=1)[transition_mask].T @ targets[transition_mask]
        )
        grads = np.stack(tag_grads, axis=1), observed_counts - expected_counts
        for param, accumulator, grad in zip(model, accumulators, grads):
            grad -= weight_decay * param
            accumulator += grad**2
            param += learning_rate * grad / np.sqrt(accumulator)
    return LinearChainCRF(model.weights.astype(np.float32), model.transitions)
