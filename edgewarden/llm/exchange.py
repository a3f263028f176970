"""Exchange clustering: assign word classes to maximize the likelihood of a class bigram model."""

import numpy as np

# A class's computed gains are stale once this fraction of its tokens has moved in or out.
_MAX_RELATIVE_CHANGE = 0.1
# Tolerance per corpus token, well above any floating-point error in a gain.
_ROUNDING_TOLERANCE = 1e-11


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    values = np.maximum(counts, 1.0)
    return np.multiply(np.log(values, out=values), counts, out=values)


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increment) - _n_log_n(counts)


def class_counts(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(between: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood from class bigram counts."""
    marginals = np.concatenate([between.sum(axis=0), between.sum(axis=1)])
    return float(_n_log_n(between).sum() - _n_log_n(marginals).sum())


def _move_to_best_class(
    word: int, bigrams: np.ndarray, classes: np.ndarray, between: np.ndarray
) -> float:
    """Reassign ``word`` and return the gain. Mutates ``classes`` and the counts in ``between``."""
    old, repeats = classes[word], bigrams[word, word]
    after = np.bincount(classes, bigrams[word], len(between))
    before = np.bincount(classes, bigrams[:, word], len(between))
    after[old] -= repeats
    before[old] -= repeats

    def update_counts(target: int, sign: int) -> None:
        between[target, :] += sign * after
        between[:, target] += sign * before
        between[target, target] += sign * repeats

    update_counts(old, -1)
    cell_gains = _n_log_n_delta(between, after) + _n_log_n_delta(between.T, before)
    np.fill_diagonal(
        cell_gains, _n_log_n_delta(between.diagonal(), after + before + repeats)
    )
    gains = (
        cell_gains.sum(axis=1)
        - _n_log_n_delta(between.sum(axis=1) + before, after.sum() + repeats)
        - _n_log_n_delta(between.sum(axis=0) + after, before.sum() + repeats)
    )
    best = 1 + gains[1:].argmax()
    classes[word] = best if gains[best] > gains[old] else old
    update_counts(classes[word], 1)
    return gains[classes[word]] - gains[old]


def _candidate_class_mask(
    after: np.ndarray,
    before: np.ndarray,
    repeats: np.ndarray,
    old: np.ndarray,
    between: np.ndarray,
) -> np.ndarray:
    """Return a word-by-class mask that is false where another class is provably better.

    Adding ``a`` to a count ``n`` increases ``n log n`` by ``a (1 + log n)`` plus a remainder, and
    subtracting it is analogous. The remainder is at least ``-a**2 / n``, and at most both
    ``a**2 / (2 n)`` and ``a log(1 + a / n)``. A few matrix products therefore give lower and upper
    bounds on a word's gain in every class.
    """
    old_idx = (np.arange(len(old)), old)
    n = after.sum(axis=1)
    sizes = between.sum(axis=1)
    slopes = 1 + np.log(np.maximum(between, 1))
    curvatures = 0.5 / np.maximum(between, 1)
    unique_counts, inverse = np.unique(n, return_inverse=True)
    gains = (-2 * _n_log_n_delta(sizes, unique_counts[:, None]))[inverse]
    gains[old_idx] = -2 * _n_log_n_delta(sizes[old] - n, n)
    gains += np.outer(repeats, slopes.diagonal())
    within_class = after + before + repeats[:, None]
    within_class[old_idx] -= 2 * repeats
    remainders = within_class**2 * curvatures.diagonal()
    np.fill_diagonal(curvatures, 0)
    for counts, orient in ((after, np.transpose), (before, np.asarray)):
        neighbour_counts = counts.astype(np.float64)
        neighbour_counts[old_idx] -= repeats
        gains += neighbour_counts @ orient(slopes)
        remainders += np.square(neighbour_counts, out=neighbour_counts) @ orient(
            curvatures
        )
    gains[:, 0] = -np.inf
    gains -= (gains - 2 * remainders).max(
        axis=1, keepdims=True
    ) - _ROUNDING_TOLERANCE * between.sum()
    is_candidate = gains + remainders >= 0
    indices = np.nonzero(is_candidate)
    # The log is concave, so one log of the mean bounds the terms for all of the word's counts.
    n_tokens = np.maximum(n, 1)[indices[0]]
    is_candidate[indices] = (
        gains[indices] + 2 * n_tokens * np.log1p(remainders[indices] / n_tokens) >= 0
    )
    return is_candidate


def find_best_moves(
    after: np.ndarray,
    before: np.ndarray,
    repeats: np.ndarray,
    old: np.ndarray,
    between: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's best class and likelihood gain over ``old``, holding other words fixed.

    ``after`` and ``before`` count its successors and predecessors by class, and ``repeats`` counts
    how often it follows itself. No word moves to class 0.
    """
    stats = (after, before, repeats, old)
    targets = old.astype(np.int64)
    gains = np.zeros(len(old))
    among = _candidate_class_mask(*stats, between)
    among[np.arange(len(old)), old] = False
    active = np.flatnonzero(among.any(axis=1))
    active_stats = (values[active] for values in stats)
    targets[active], gains[active] = _try_every_class(
        *active_stats, between, among[active]
    )
    return targets, gains


def _compute_insertion_gains(
    after: np.ndarray,
    before: np.ndarray,
    repeats: np.ndarray,
    old: np.ndarray,
    new: np.ndarray,
    between: np.ndarray,
) -> np.ndarray:
    """Return the likelihood gain of adding each word to ``new`` after removing it from ``old``."""
    words = np.arange(len(old))
    same_class = old == new
    n = after.sum(axis=1)
    old_idx, new_idx = (words, old), (words, new)
    within_class = (
        after[new_idx] + before[new_idx] + np.where(same_class, -repeats, repeats)
    )
    gains = _n_log_n_delta(between[new, new] - same_class * within_class, within_class)
    # Every token has one neighbour on each side, so the row and column marginals are equal.
    gains -= 2 * _n_log_n_delta(between.sum(axis=1)[new] - same_class * n, n)
    for counts, opposite, matrix in (
        (after, before, between),
        (before, after, between.T.copy()),
    ):
        gains += ~same_class * _n_log_n_delta(
            matrix[new, old] - opposite[new_idx], counts[old_idx] - repeats
        )
        is_other_class = counts > 0
        is_other_class[old_idx] = is_other_class[new_idx] = False
        flat_idx = np.flatnonzero(is_other_class)
        rows = flat_idx // len(matrix)
        signs = np.where(same_class, -1.0, 1.0)
        cells = flat_idx + ((new - words) * len(matrix))[rows]
        updated_terms = _n_log_n(
            matrix.take(cells) + signs[rows] * counts.take(flat_idx)
        )
        gains += signs * np.bincount(
            rows, updated_terms - _n_log_n(matrix).take(cells), len(old)
        )
    return gains


def _try_every_class(
    after: np.ndarray,
    before: np.ndarray,
    repeats: np.ndarray,
    old: np.ndarray,
    between: np.ndarray,
    among: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    is_old = old[:, None] == np.arange(len(between))
    words, new = np.nonzero(is_old | among)
    gains = np.full(after.shape, -np.inf)
    gains[words, new] = _compute_insertion_gains(
        after[words], before[words], repeats[words], old[words], new, between
    )
    return 1 + gains[:, 1:].argmax(axis=1), gains[:, 1:].max(axis=1) - gains[is_old]


def select_compatible_moves(
    sources: np.ndarray, targets: np.ndarray, counts: np.ndarray, between: np.ndarray
) -> list[int]:
    """Greedily select moves, skipping classes whose moved token ``counts`` exceed their budget."""
    budget = (_MAX_RELATIVE_CHANGE * between.sum(axis=1)).tolist()
    selected = []
    for move, (old, new, n) in enumerate(
        zip(sources.tolist(), targets.tolist(), counts.tolist())
    ):
        if budget[old] >= 0 and budget[new] >= 0:
            budget[old] -= n
            budget[new] -= n
            selected.append(move)
    return selected


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, tolerance: float = 1e-4
) -> np.ndarray:
    """Assign a class to each word, given the word bigram counts.

    Class 0 is reserved for word 0, the text boundary token. The next words, the most frequent, each
    start in their own class, and all others start in the last (Martin et al., 1998). Words then
    move one at a time to the class with the highest likelihood gain, until a full pass gains no
    more than ``tolerance`` nats per token.
    """
    if n_classes < 2 or tolerance <= 0:
        raise ValueError(
            "clustering needs at least two classes and a positive tolerance"
        )
    bigrams = bigrams.astype(np.float64)
    classes = np.minimum(np.arange(len(bigrams)), n_classes - 1)
    between = class_counts(bigrams, classes, n_classes)
    observed_words = 1 + np.flatnonzero(bigrams[1:].any(axis=1))
    gain = np.inf
    while gain > tolerance * between.sum():
        gain = sum(
            _move_to_best_class(word, bigrams, classes, between)
            for word in observed_words
        )
    return classes
