"""A log-bilinear language model trained with noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are linearly projected to a predicted embedding. A candidate's logit is its embedding's dot
product with that prediction, plus its log frequency. The softmax is factorized into a class and a member of that
class, so exact normalization takes 128 dot products instead of 4,096.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from cupel.llm.texts import lengths_to_offsets

CLASSES = 64
SYMBOLS = CLASSES * 64
CONTEXT = 4
EMBEDDING_DIM = 16

_NOISE_SAMPLES = 8
_LEARNING_RATE = 0.08

# Tokens of the same class are processed in blocks that share noise samples and a candidate matrix.
_BLOCK_TOKENS = 32
_BLOCKS_PER_STEP = 96

# Row layout of the parameter matrix: context embeddings for each symbol and the start-of-text marker, output
# embeddings for each symbol and class, then a square projection matrix for each context position.
_TEXT_START = SYMBOLS
_MEMBER_OFFSET = SYMBOLS + 1
_CLASS_OFFSET = _MEMBER_OFFSET + SYMBOLS
_POSITION_OFFSET = _CLASS_OFFSET + CLASSES

Texts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LogBilinear:
    """Learned ``parameters`` over a positive unigram ``frequency``. Texts are flat symbol arrays with offsets."""

    frequency: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(cls, frequency: np.ndarray, seed: int) -> "LogBilinear":
        """Initialize a model that predicts the unigram distribution."""
        parameters = np.zeros(
            (_POSITION_OFFSET + CONTEXT * EMBEDDING_DIM, EMBEDDING_DIM), np.float32
        )
        parameters[:_MEMBER_OFFSET] = np.random.default_rng(seed).normal(
            0, 0.1, (_MEMBER_OFFSET, EMBEDDING_DIM)
        )
        parameters[_POSITION_OFFSET:] = (
            np.tile(np.eye(EMBEDDING_DIM), (CONTEXT, 1)) / CONTEXT
        )
        return cls(frequency, parameters)

    def trained_on(
        self, batches: Iterable[Texts], seed: list[int]
    ) -> tuple["LogBilinear", int]:
        """Run one Adagrad epoch over the batches and return the updated model and the number of tokens processed."""
        rng = np.random.default_rng(seed)
        parameters, num_tokens = self.parameters.copy(), 0
        squared_grad_sum = np.full_like(parameters, 0.1)
        for symbols, offsets in batches:
            for classes, positions, context in _iter_minibatches(symbols, offsets, rng):
                shared_rows = np.column_stack(
                    [_CLASS_OFFSET + classes, *self._noise(classes, rng)]
                )
                gradient = _contrastive_gradient(
                    parameters, context, symbols[positions], positions >= 0, shared_rows
                )
                squared_grad_sum += gradient * gradient
                parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
            num_tokens += len(symbols)
        return replace(self, parameters=parameters), num_tokens

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability. In any context, the probabilities of all symbols sum to 1."""
        class_vectors = self.parameters[None, _CLASS_OFFSET:_POSITION_OFFSET]
        member_vectors = (
            self.parameters[_MEMBER_OFFSET:_CLASS_OFFSET]
            .reshape(-1, CLASSES, EMBEDDING_DIM)
            .swapaxes(0, 1)
            .copy()
        )
        class_priors, member_priors = self._shares
        log_probs = np.empty(len(symbols) + 1)
        for classes, positions, context in _iter_minibatches(symbols, offsets):
            predicted = _predict(self.parameters, context)[1]
            members, target_classes = np.divmod(symbols[positions], CLASSES)
            member_log_probs = _log_softmax(
                predicted, member_vectors[classes], member_priors[classes], members
            )
            log_probs[positions] = (
                _log_softmax(
                    predicted, class_vectors, class_priors[None], target_classes
                )
                + member_log_probs
            )
        return log_probs[:-1]

    @cached_property
    def _shares(self) -> tuple[np.ndarray, np.ndarray]:
        """The unigram priors P(class) and P(member | class)."""
        table = self.frequency.reshape(-1, CLASSES).T
        return table.sum(axis=1) / table.sum(), table / table.sum(axis=1, keepdims=True)

    @cached_property
    def _cumulative_shares(self) -> tuple[np.ndarray, np.ndarray]:
        return self._shares[0].cumsum()[:-1], self._shares[1].cumsum()[:-1]

    def _noise(
        self, classes: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample noise classes and in-class members for each block by frequency, as parameter row indices."""
        draws = rng.random((2, len(classes), _NOISE_SAMPLES))
        class_cdf, member_cdf = self._cumulative_shares
        members = member_cdf.searchsorted(classes[:, None] + draws[1]) % (
            SYMBOLS // CLASSES
        )
        return (
            _CLASS_OFFSET + class_cdf.searchsorted(draws[0]),
            _MEMBER_OFFSET + members * CLASSES + classes[:, None],
        )


def _iter_minibatches(
    symbols: np.ndarray, offsets: np.ndarray, rng: np.random.Generator | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield minibatches of blocks as (block classes, token positions padded with -1, token contexts)."""
    classes = (symbols % CLASSES).astype(np.uint8)
    counts = np.bincount(classes, minlength=CLASSES)
    block_counts = -(-counts // _BLOCK_TOKENS)
    padding_before = (
        lengths_to_offsets(block_counts) * _BLOCK_TOKENS - lengths_to_offsets(counts)
    )[:-1]
    positions = np.full(block_counts.sum() * _BLOCK_TOKENS, -1)
    positions[np.arange(len(symbols)) + np.repeat(padding_before, counts)] = np.argsort(
        classes, kind="stable"
    )
    positions = positions.reshape(-1, _BLOCK_TOKENS)
    block_classes = np.repeat(np.arange(CLASSES), block_counts)

    padded_positions = np.arange(len(symbols)) + CONTEXT * np.repeat(
        np.arange(1, len(offsets)), np.diff(offsets)
    )
    padded = np.full(len(symbols) + CONTEXT * len(offsets), _TEXT_START, np.int16)
    padded[padded_positions] = symbols
    contexts = np.column_stack(
        [padded[padded_positions - lag] for lag in range(1, CONTEXT + 1)]
    )

    order = rng.permutation(len(positions)) if rng else np.arange(len(positions))
    for start in range(0, len(order), _BLOCKS_PER_STEP):
        block_ids = order[start : start + _BLOCKS_PER_STEP]
        yield block_classes[block_ids], positions[block_ids], contexts.take(
            positions[block_ids], axis=0
        ).astype(np.intp)


def _predict(
    parameters: np.ndarray, context: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated context embeddings and the predictions, whose first component is 1 for the bias."""
    context_vectors = parameters.take(context, axis=0).reshape(
        -1, CONTEXT * EMBEDDING_DIM
    )
    predicted = (context_vectors @ parameters[_POSITION_OFFSET:]).reshape(
        -1, _BLOCK_TOKENS, EMBEDDING_DIM
    )
    predicted[..., 0] = 1
    return context_vectors, predicted


def _contrastive_gradient(
    parameters: np.ndarray,
    context: np.ndarray,
    targets: np.ndarray,
    is_token: np.ndarray,
    shared_rows: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the logistic loss for discriminating targets from noise samples.

    ``shared_rows`` holds the parameter rows of each block's true class, followed by its noise samples. Noise is
    sampled by frequency, so the frequencies cancel and the logit is the dot product minus ``log(_NOISE_SAMPLES)``.
    """

    def posterior(scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(_NOISE_SAMPLES))))

    context_vectors, predicted = _predict(parameters, context)
    targets = _MEMBER_OFFSET + targets
    target_vectors = parameters.take(targets, axis=0)
    shared_vectors = parameters.take(shared_rows, axis=0)
    target_errors = (
        (posterior(np.einsum("btw,btw->bt", predicted, target_vectors)) - 1) * is_token
    )[..., None]
    shared_errors = posterior(predicted @ shared_vectors.swapaxes(1, 2))
    shared_errors[..., 0] -= 1
    shared_errors *= is_token[..., None]
    prediction_grad = (
        shared_errors @ shared_vectors + target_errors * target_vectors
    ).reshape(-1, EMBEDDING_DIM)
    prediction_grad[:, 0] = 0

    gradient = np.zeros_like(parameters)
    gradient[_POSITION_OFFSET:] = context_vectors.T @ prediction_grad
    _add_to_rows(gradient, context, prediction_grad @ parameters[_POSITION_OFFSET:].T)
    _add_to_rows(gradient, targets, target_errors * predicted)
    _add_to_rows(gradient, shared_rows, shared_errors.swapaxes(1, 2) @ predicted)
    return gradient


def _add_to_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    # NumPy's scatter-add is only fast on flat arrays, and a complex view lets it update two values at a time.
    pairs_per_row = EMBEDDING_DIM // 2
    flat_indices = (rows[..., None] * pairs_per_row + np.arange(pairs_per_row)).ravel()
    np.add.at(
        matrix.ravel().view(np.complex64),
        flat_indices,
        values.ravel().view(np.complex64),
    )


def _log_softmax(
    predicted: np.ndarray, vectors: np.ndarray, priors: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log probability of each token's target, normalized over its block's candidates."""
    odds = predicted @ vectors.swapaxes(1, 2)
    np.exp(odds.clip(-60, 60, out=odds), out=odds)
    normalizers = (odds @ priors[..., None].astype(np.float32))[..., 0]
    target_odds = np.take_along_axis(odds, targets[..., None], axis=2)[..., 0]
    return np.log(
        np.take_along_axis(priors, targets, axis=1) * target_odds / normalizers
    )
