"""A class-factored log-bilinear trigram model over symbols, trained by noise-contrastive estimation (NCE).

Symbol s is member ``s % n_members`` of class ``s // n_members``. Its probability is P(class) * P(member | class), so
normalizing a context takes one product with the class embeddings and one with a single class's member embeddings.
"""

from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

# The end-of-text symbol, which also pads the context of the next text's first symbols.
END_SYMBOL = 1
TOKENS_PER_STEP = 1_024
# Consecutive tokens share noise classes. Noise members must be sampled from each token's own class.
TOKENS_PER_NOISE_DRAW = 32
NOISE_CLASSES = 16
NOISE_MEMBERS = 1
_NOISE_TABLE_SIZE = 1 << 19
_CLIP_INTERVAL_STEPS = 16
_MAX_EFFECTIVE_TERMS = 3
# Small enough for a batch's softmax terms to fit in the CPU cache.
_SCORING_BATCH_SIZE = 256
# Class normalizers are precomputed for contexts made of this many top symbols, and computed on demand for the rest.
_N_PRECOMPUTED = 2_048
# Vectors are clipped to _LIMIT and quantized to multiples of _GRID for scoring, so their products are exact in float32.
_LIMIT, _GRID = 2.0, 2.0**-8


class LogBilinear(NamedTuple):
    """Model parameters. ``[inputs[u], inputs[v]] @ positions`` is the predicted vector for the context (u, v).

    Its dot product with a row of ``outputs``, plus ``bias``, is added to the unigram log-probability of that row's
    symbol or class. Class rows are stored after the symbol rows.
    """

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, n_members: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialize a model that predicts exactly the unigram distribution, with identical embeddings per class."""
        n_rows = n_classes * n_members + n_classes
        rng = np.random.default_rng(seed)
        params = (
            rng.normal(0, 0.15, (n_classes, dimensions)).repeat(n_members, axis=0),
            np.vstack([0.5 * np.eye(dimensions), np.eye(dimensions)]),
            np.zeros((n_rows, dimensions)),
            np.zeros(n_rows),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def with_flat(self, values: np.ndarray) -> "LogBilinear":
        params = np.split(
            values.astype(np.float32), np.cumsum([param.size for param in self])[:-1]
        )
        return LogBilinear(*(new.reshape(old.shape) for new, old in zip(params, self)))

    def trained(
        self, symbols: np.ndarray, unigram: np.ndarray, lr: float, seed: list[int]
    ) -> "LogBilinear":
        """Return a copy of the model trained for one shuffled epoch on ``symbols``, a concatenation of whole texts.

        ``unigram`` has one row per class and is also the noise distribution. Updates are sparse: each step changes only
        the rows in its minibatch, with a smaller step size for rows that occur often.
        """
        rng = np.random.default_rng(seed)
        model = self.with_flat(self.flat())
        quantiles = (np.arange(_NOISE_TABLE_SIZE) + 0.5) / _NOISE_TABLE_SIZE
        noise_table = np.searchsorted(np.cumsum(unigram)[:-1], quantiles).astype(
            np.int32
        )
        class_starts = noise_table.searchsorted(
            np.arange(len(unigram) + 1) * unigram.shape[1]
        )

        examples = np.column_stack([*get_context_symbols(symbols), symbols])
        order = np.resize(
            rng.permutation(len(symbols)),
            len(symbols) + -len(symbols) % TOKENS_PER_NOISE_DRAW,
        )
        examples = examples.take(order, axis=0)
        class_draws = rng.integers(
            0, _NOISE_TABLE_SIZE, (len(order) // TOKENS_PER_NOISE_DRAW, NOISE_CLASSES)
        )
        low, high = (
            class_starts[shift:].take(examples[:, 2:] // unigram.shape[1])
            for shift in (0, 1)
        )
        member_draws = (
            low + rng.random((len(order), NOISE_MEMBERS)) * (high - low)
        ).astype(np.intp)
        noise_classes = noise_table[class_draws] // unigram.shape[1]
        noise_members = noise_table.take(member_draws, mode="clip")
        for start in range(0, len(order), TOKENS_PER_STEP):
            batch = slice(start, start + TOKENS_PER_STEP)
            draws = slice(
                batch.start // TOKENS_PER_NOISE_DRAW,
                batch.stop // TOKENS_PER_NOISE_DRAW,
            )
            context = examples[batch, :2].astype(np.intp)
            target = examples[batch, 2].astype(np.intp)
            grads = model.gradients(
                context,
                target,
                noise_classes[draws],
                noise_members[batch],
                unigram.shape,
            )
            input_steps = _step_sizes(grads.read, lr)
            output_steps = _step_sizes(grads.scored, lr)
            _scatter_add_rows(
                model.inputs,
                grads.read,
                np.einsum("ij,i->ij", grads.inputs, input_steps),
            )
            _scatter_add_rows(
                model.outputs,
                grads.scored,
                np.einsum("ij,i->ij", grads.outputs, output_steps),
            )
            np.add.at(model.bias, grads.scored, grads.bias * output_steps / 8)
            np.clip(
                model.positions - lr / TOKENS_PER_STEP * grads.positions,
                -1,
                1,
                out=model.positions,
            )
            if start % (_CLIP_INTERVAL_STEPS * TOKENS_PER_STEP) == 0:
                for table in (model.inputs, model.outputs):
                    table.clip(-_LIMIT, _LIMIT, out=table)
        return model

    def gradients(
        self,
        context: np.ndarray,
        target: np.ndarray,
        noise_classes: np.ndarray,
        noise_members: np.ndarray,
        shape: tuple[int, int],
    ) -> "Slopes":
        """Compute gradients of the NCE logistic loss: target class vs. noise classes, and target vs. noise members."""
        (n_classes, n_members), dimensions = shape, self.inputs.shape[1]
        class_offset = n_classes * n_members
        context_vectors = self.inputs.take(context, axis=0).reshape(len(target), -1)
        # Clipping only guards against divergence after a step overshoots.
        predicted = (context_vectors @ self.positions).clip(-4 * _LIMIT, 4 * _LIMIT)

        # Log-odds of the model against the noise distribution. The unigram term appears in both and cancels out.
        token_rows = np.column_stack(
            [class_offset + target // n_members, target, noise_members]
        )
        n_noise = np.array(
            [
                noise_classes.shape[1],
                *[noise_members.shape[1]] * (token_rows.shape[1] - 1),
            ],
            context_vectors.dtype,
        )
        token_vectors = self.outputs.take(token_rows, axis=0)
        token_errors = _sigmoid(
            np.einsum("ij,ikj->ik", predicted, token_vectors)
            + self.bias[token_rows]
            - np.log(n_noise)
        )
        token_errors[:, :2] -= 1

        shared_rows = class_offset + noise_classes
        pred_by_draw = predicted.reshape(len(noise_classes), -1, dimensions)
        shared_vectors = self.outputs.take(shared_rows, axis=0)
        shared_bias = self.bias[shared_rows] - np.log(n_noise[0])
        shared_errors = _sigmoid(
            pred_by_draw @ shared_vectors.transpose(0, 2, 1) + shared_bias[:, None]
        )

        grad_predicted = np.einsum("ik,ikj->ij", token_errors, token_vectors)
        grad_predicted += (shared_errors @ shared_vectors).reshape(-1, dimensions)
        grad_outputs = (
            np.einsum("ik,ij->ikj", token_errors, predicted),
            shared_errors.transpose(0, 2, 1) @ pred_by_draw,
        )
        return Slopes(
            read=context.ravel(),
            inputs=(grad_predicted @ self.positions.T).reshape(-1, dimensions),
            positions=context_vectors.T @ grad_predicted,
            scored=np.append(token_rows, shared_rows),
            outputs=np.vstack([grad.reshape(-1, dimensions) for grad in grad_outputs]),
            bias=np.append(token_errors, shared_errors.sum(axis=1)),
        )

    def normalized(self, unigram: np.ndarray) -> "NormalizedModel":
        n_classes, n_members = unigram.shape
        projections = (
            (self.inputs @ matrix).clip(-_LIMIT / 2, _LIMIT / 2)
            for matrix in np.split(self.positions, 2)
        )
        far, near = (
            _quantize_vectors(projection, np.full(len(projection), 0.5))
            for projection in projections
        )
        class_probs = unigram.sum(axis=1)
        log_prior = np.log(
            np.maximum(np.append(unigram / class_probs[:, None], class_probs), 1e-20)
        )
        outputs = _quantize_vectors(
            self.outputs, log_prior + self.bias.clip(-_LIMIT, _LIMIT)
        )
        frequent = np.argsort(-unigram.ravel(), kind="stable")[:_N_PRECOMPUTED]
        members = outputs[:-n_classes].reshape(n_classes, n_members, -1)
        return NormalizedModel(far, near, outputs[-n_classes:], members, frequent)


class Slopes(NamedTuple):
    """Sparse gradients. ``read`` holds the row indices for ``inputs``, and ``scored`` for ``outputs`` and ``bias``."""

    read: np.ndarray
    inputs: np.ndarray
    positions: np.ndarray
    scored: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class NormalizedModel:
    """Embeddings for inference, with an extra component that folds the unigram term and bias into the dot product."""

    far: np.ndarray
    near: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    frequent: np.ndarray

    @cached_property
    def _class_factors(self) -> list[np.ndarray]:
        """Factors of the class softmax. Each term is the far symbol's factor times the near symbol's factor."""
        return [
            np.exp(projection @ self.classes.T) for projection in (self.far, self.near)
        ]

    @cached_property
    def _tabulated(self) -> tuple[np.ndarray, np.ndarray]:
        """Each symbol's index in ``frequent`` (-1 if absent), and the class normalizers for pairs of those symbols."""
        ranks, (far, near) = np.full(len(self.far), -1), (
            factors[self.frequent] for factors in self._class_factors
        )
        ranks[self.frequent] = np.arange(len(self.frequent))
        return ranks, far @ near.T

    def _class_totals(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        (ranks, table), (far_factors, near_factors) = (
            self._tabulated,
            self._class_factors,
        )
        row, column = ranks[far], ranks[near]
        totals = table[row, column]
        cache_misses = np.flatnonzero((row < 0) | (column < 0))
        for batch in np.array_split(
            cache_misses, len(cache_misses) // _SCORING_BATCH_SIZE + 1
        ):
            totals[batch] = np.einsum(
                "ij,ij->i",
                far_factors.take(far[batch], 0),
                near_factors.take(near[batch], 0),
            )
        return totals

    def log_probabilities(
        self, far: np.ndarray, near: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return ln P(symbol | far, near) in row 0, and the same for member 0 of each symbol's class in row 1.

        For any context, the probabilities sum to 1 over all symbols. Only the given contexts are normalized.
        """
        class_ids, member_ids = np.divmod(symbols, self.members.shape[1])
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        far, near, class_ids, member_ids = (
            values[order] for values in (far, near, class_ids, member_ids)
        )
        class_logits, member_logits, unk_logits, member_totals = np.empty(
            (4, len(order))
        )
        bounds = np.flatnonzero(np.diff(class_ids)) + 1, [
            *range(0, len(order), 4 * _SCORING_BATCH_SIZE),
            len(order),
        ]
        for batch in starmap(slice, pairwise(np.union1d(*bounds))):
            predicted = self.far.take(far[batch], 0) + self.near.take(near[batch], 0)
            logits = predicted @ self.members[class_ids[batch.start]].T
            class_logits[batch] = predicted @ self.classes[class_ids[batch.start]]
            member_logits[batch], unk_logits[batch] = (
                logits[np.arange(len(logits)), member_ids[batch]],
                logits[:, 0],
            )
            member_totals[batch] = np.einsum("ij->i", np.exp(logits, out=logits))
        base = class_logits - np.log(self._class_totals(far, near) * member_totals)
        logp = np.empty((2, len(order)))
        logp[0, order], logp[1, order] = base + member_logits, base + unk_logits
        return logp


def get_context_symbols(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols at lag 2 (far) and lag 1 (near) for each position, without crossing text boundaries."""
    near = np.roll(symbols, 1)
    return np.where(near == END_SYMBOL, near, np.roll(near, 1)), near


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _step_sizes(row_indices: np.ndarray, lr: float) -> np.ndarray:
    """Return a step size per gradient term, damped so that a row's total update is at most that of a few terms."""
    n_terms = np.bincount(row_indices)[row_indices].astype(np.float32)
    return -lr / np.sqrt(n_terms + (n_terms / _MAX_EFFECTIVE_TERMS) ** 2)


def _quantize_vectors(vectors: np.ndarray, last_column: np.ndarray) -> np.ndarray:
    parts = (
        np.rint(vectors.clip(-_LIMIT, _LIMIT) / _GRID) * _GRID,
        np.rint(last_column / _GRID**2) * _GRID**2,
    )
    return np.column_stack(parts).astype(np.float32)


def _scatter_add_rows(table: np.ndarray, keys: np.ndarray, updates: np.ndarray) -> None:
    """Add ``updates`` to the rows of ``table`` indexed by ``keys``, in place.

    ``np.add.at`` is only fast on 1-D arrays, and a complex64 view lets it process two entries at a time.
    """
    packed = table.view(np.complex64)
    np.add.at(
        packed.ravel(),
        _places(packed.shape).take(keys, axis=0).ravel(),
        updates.view(np.complex64).ravel(),
    )


@cache
def _places(shape: tuple[int, int]) -> np.ndarray:
    return np.arange(shape[0] * shape[1]).reshape(shape)
