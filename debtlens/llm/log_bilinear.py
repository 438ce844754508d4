"""A log-bilinear next-token model trained with noise-contrastive estimation (NCE).

Based on Mnih and Teh (2012), with an embedding per token and position. The embeddings of the two
preceding tokens are summed into a context vector `c`, and

    P(token | c) = unigram(token) * exp(c . embedding(token) + bias(token)) / Z(c).

Token ids are ordered by descending frequency. The far context position (two tokens back) only
distinguishes the first `FAR_CONTEXT_TOKENS` ids, which keeps the number of contexts small enough
to compute `Z` exactly for all of them.
"""

import numpy as np

from debtlens.llm.logistic import sigmoid

FAR_CONTEXT_TOKENS = 256

_GROUP, _NOISE_SAMPLES = (
    32,
    8,
)  # Each group of examples shares one set of noise samples.
_LEARNING_RATE, _WEIGHT_DECAY = 0.1, 1e-3
_CONTEXT_BATCH_SIZE = 512


class LogBilinear:
    """A log-bilinear model whose `table` stacks target, near-context and far-context embeddings.

    The last column holds the target token's bias; in a context vector that component is always 1.
    """

    def __init__(self, unigram: np.ndarray, table: np.ndarray):
        self.unigram = unigram
        self.table = table.astype(np.float32)
        self._size = len(unigram)

    @classmethod
    def initial(cls, unigram: np.ndarray, embedding_dim: int) -> "LogBilinear":
        """Initialise with small random embeddings and zero bias, close to the unigram model."""
        shape = 2 * len(unigram) + FAR_CONTEXT_TOKENS, embedding_dim
        embeddings = np.random.default_rng(0).normal(0, 0.05, shape)
        return cls(unigram, np.column_stack([embeddings, np.zeros(len(embeddings))]))

    def log_normalisers(self) -> np.ndarray:
        """Compute log Z for every (near, far) pair of context tokens.

        The exponential of a sum factorises, so the sum over all target tokens reduces to a matrix
        product.
        """
        targets, near, far = np.split(
            self.table.astype(float), [self._size, 2 * self._size]
        )
        embeddings = targets[:, :-1]
        far_factors = (
            np.exp(embeddings @ far[:, :-1].T + targets[:, -1:]) * self.unigram[:, None]
        )
        batches = np.split(
            near[:, :-1], range(_CONTEXT_BATCH_SIZE, self._size, _CONTEXT_BATCH_SIZE)
        )
        log_sums = (
            np.log(np.exp(batch @ embeddings.T) @ far_factors) for batch in batches
        )
        return np.concatenate([batch.astype(np.float32) for batch in log_sums])

    def log_lift(self, examples: np.ndarray, log_normalisers: np.ndarray) -> np.ndarray:
        """Return log(P(token | context) / unigram(token)) for rows of (token, near, far) ids."""
        target, near, far = self._rows(examples)
        scores = np.einsum(
            "nd,nd->n", self._contexts(near, far), self.table.take(target, axis=0)
        )
        return scores - log_normalisers[near - self._size, far - 2 * self._size]

    def learn(
        self, examples: np.ndarray, grad_sq_sum: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Take one AdaGrad step on the NCE objective, sampling noise from the unigram model.

        `grad_sq_sum` is the running sum of squared gradients and is updated in place.
        """
        num_groups = -(-len(examples) // _GROUP)
        width = self.table.shape[1]
        target, near, far = self._rows(np.resize(examples, (num_groups * _GROUP, 3)))
        noise = rng.choice(self._size, num_groups * _NOISE_SAMPLES, p=self.unigram)
        contexts = self._contexts(near, far)
        target_vectors = self.table.take(target, axis=0)
        grouped = contexts.reshape(num_groups, _GROUP, width)
        noise_vectors = self.table.take(noise, axis=0).reshape(
            num_groups, _NOISE_SAMPLES, width
        )

        log_noise_ratio = np.float32(np.log(_NOISE_SAMPLES))
        pos_grad = sigmoid(
            log_noise_ratio - np.einsum("nd,nd->n", contexts, target_vectors)
        )[:, None]
        neg_grad = -sigmoid(
            grouped @ noise_vectors.transpose(0, 2, 1) - log_noise_ratio
        )
        context_grad = pos_grad * target_vectors + (neg_grad @ noise_vectors).reshape(
            -1, width
        )
        row_grads = (
            pos_grad * contexts,
            neg_grad.transpose(0, 2, 1) @ grouped,
            context_grad,
            context_grad,
        )

        gradient = -_WEIGHT_DECAY * self.table
        for rows, row_grad in zip((target, noise, near, far), row_grads):
            flat_indices = (rows * width)[:, None] + np.arange(width)
            np.add.at(gradient.reshape(-1), flat_indices.ravel(), row_grad.ravel())
        grad_sq_sum += gradient * gradient
        self.table += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)

    def _rows(self, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        target, near, far = examples.T
        return (
            target,
            near + self._size,
            np.minimum(far, FAR_CONTEXT_TOKENS - 1) + 2 * self._size,
        )

    def _contexts(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        contexts = self.table.take(near, axis=0)
        contexts += self.table.take(far, axis=0)
        contexts[:, -1] = 1
        return contexts
