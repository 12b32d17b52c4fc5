"""A log-bilinear trigram model over symbols, trained with noise-contrastive estimation (NCE).

See Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NOISE_SAMPLES = 16
# Number of examples that share one set of noise samples, which lets the noise be scored with a matrix product.
_GROUP_SIZE = 64
_LEARNING_RATE = 0.15
_DAMPING = 4.0
_SCORING_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class LogBilinear:
    """The score of symbol ``w`` after ``a, b`` is ``([r_a, r_b] @ projection) . q_w + bias_w + log unigram_w``.

    ``weights`` concatenates the input embeddings ``r``, projection matrix, output embeddings ``q`` and biases.
    """

    unigram: np.ndarray
    dimensions: int
    weights: np.ndarray

    @classmethod
    def initial(
        cls, unigram: np.ndarray, dimensions: int, seed: int = 0
    ) -> LogBilinear:
        """Initialise a model whose predictions are close to the unigram distribution."""
        num_weights = 2 * dimensions * (len(unigram) + dimensions) + len(unigram)
        model = cls(unigram, dimensions, np.zeros(num_weights, np.float32))
        input_embeddings, projection, output_embeddings, _ = model.parts()
        input_embeddings[:] = output_embeddings[:] = np.random.default_rng(seed).normal(
            0, 0.05, input_embeddings.shape
        )
        projection[:] = np.tile(np.eye(dimensions), (2, 1))
        return model

    def parts(self) -> tuple[np.ndarray, ...]:
        """Return views of the input embeddings, projection matrix, output embeddings and biases."""
        table_size = len(self.unigram) * self.dimensions
        projection_size = 2 * self.dimensions**2
        *matrices, biases = np.split(
            self.weights, np.cumsum([table_size, projection_size, table_size])
        )
        return *(matrix.reshape(-1, self.dimensions) for matrix in matrices), biases

    def gradient(self, examples: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the NCE loss gradient for ``examples`` (group, row, [a, b, w]) against ``noise`` (group, sample)."""
        input_embeddings, projection, output_embeddings, biases = self.parts()
        num_groups, group_size, _ = examples.shape
        context = examples[..., :2]
        targets = examples[..., 2]
        context_vectors = input_embeddings.take(context, axis=0).reshape(
            num_groups * group_size, -1
        )
        predicted = (context_vectors @ projection).reshape(num_groups, group_size, -1)
        true_vectors = output_embeddings.take(targets, axis=0)
        noise_vectors = output_embeddings.take(noise, axis=0)

        # Noise is sampled from the unigram distribution, so that term cancels in the log odds of data against noise.
        log_num_noise = np.float32(np.log(noise.shape[1]))
        true_error = (
            _sigmoid(
                np.einsum("grd,grd->gr", predicted, true_vectors)
                + biases[targets]
                - log_num_noise
            )
            - 1
        )
        noise_error = _sigmoid(
            predicted @ noise_vectors.transpose(0, 2, 1)
            + (biases[noise] - log_num_noise)[:, None]
        )

        grad_predicted = (
            true_error[..., None] * true_vectors + noise_error @ noise_vectors
        ).reshape(num_groups * group_size, -1)
        grads = LogBilinear(self.unigram, self.dimensions, np.zeros_like(self.weights))
        grad_input, grad_projection, grad_output, grad_bias = grads.parts()
        grad_projection[:] = context_vectors.T @ grad_predicted
        _scatter_add(grad_input, context, grad_predicted @ projection.T)
        _scatter_add(grad_output, targets, true_error[..., None] * predicted)
        _scatter_add(grad_output, noise, noise_error.transpose(0, 2, 1) @ predicted)
        np.add.at(grad_bias, targets.ravel(), true_error.ravel())
        np.add.at(grad_bias, noise.ravel(), noise_error.sum(axis=1).ravel())
        return grads.weights


class Trainer:
    """Trains a private copy of a model with AdaGrad."""

    def __init__(
        self, model: LogBilinear, batch_size: int, seed: tuple[int, ...]
    ) -> None:
        # An unpickled array has its own dtype object, which makes ``np.add.at`` many times slower, hence the cast.
        self.model = LogBilinear(
            model.unigram, model.dimensions, model.weights.astype(np.float32)
        )
        self._batch_size = max(batch_size // _GROUP_SIZE, 1) * _GROUP_SIZE
        self._squares = np.full_like(self.model.weights, _DAMPING)
        self._cumulative = np.cumsum(model.unigram)[:-1]
        self._random = np.random.default_rng(seed)

    def learn(self, examples: np.ndarray) -> None:
        """Train for one pass over shuffled [a, b, w] rows. The last group is padded with repeated examples."""
        order = np.resize(
            self._random.permutation(len(examples)),
            -(-len(examples) // _GROUP_SIZE) * _GROUP_SIZE,
        )
        for start in range(0, len(order), self._batch_size):
            batch = examples.take(
                order[start : start + self._batch_size], axis=0
            ).reshape(-1, _GROUP_SIZE, 3)
            noise = np.searchsorted(
                self._cumulative, self._random.random((len(batch), _NOISE_SAMPLES))
            )
            gradient = self.model.gradient(batch, noise)
            self._squares += gradient * gradient
            self.model.weights[:] -= _LEARNING_RATE * gradient / np.sqrt(self._squares)


class Softmax:
    """Exact softmax over a model's scores, with precomputed normalising constants.

    The exponentiated score factorises into a term for ``a`` and a term for ``b``. One matrix product of the two factor
    tables therefore gives the normalising constant for every context, and scoring a token needs only a lookup.
    """

    def __init__(self, model: LogBilinear) -> None:
        input_embeddings, projection, self._outputs, biases = model.parts()
        self._from_older, self._from_newer = (
            input_embeddings @ block for block in np.split(projection, 2)
        )
        self._biases = biases + np.log(model.unigram)
        prev2_logits, prev1_logits = (
            projected.astype(float) @ self._outputs.T
            for projected in (self._from_older, self._from_newer)
        )
        prev2_logits += self._biases
        prev2_max = prev2_logits.max(axis=1, keepdims=True)
        prev1_max = prev1_logits.max(axis=1, keepdims=True)
        sum_exp = np.exp(prev2_logits - prev2_max) @ np.exp(prev1_logits - prev1_max).T
        self._log_sums = (np.log(sum_exp) + prev2_max + prev1_max.T).astype(np.float32)

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log of ``P(w | a, b)`` for each [a, b, w] row."""
        scores = np.empty(len(examples))
        for start in range(0, len(examples), _SCORING_BATCH_SIZE):
            rows = slice(start, start + _SCORING_BATCH_SIZE)
            prev2, prev1, target = examples[rows].T
            predicted = self._from_older.take(prev2, axis=0) + self._from_newer.take(
                prev1, axis=0
            )
            dot_products = np.einsum(
                "rd,rd->r", predicted, self._outputs.take(target, axis=0)
            )
            scores[rows] = (
                dot_products + self._biases[target] - self._log_sums[prev2, prev1]
            )
        return scores


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating duplicate indices. NumPy is only fast at this on a flat array."""
    flat_indices = rows.reshape(-1, 1).astype(np.intp) * table.shape[1] + np.arange(
        table.shape[1]
    )
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
