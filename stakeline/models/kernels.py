"""NumPy kernels that run inside Spark tasks, each on a bounded batch."""

import sys

import numpy as np
from pyspark import cloudpickle

# Serialize this module with each task, so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NEWTON_STEPS = 200
_CENTRING_PARAMETER = 0.1
_STEP_TO_BOUNDARY = 0.99


def resampled_sums(
    values: np.ndarray,
    counts: np.ndarray,
    shard_index: int,
    shard_sizes: np.ndarray,
    seed: int,
    num_resamples: int,
) -> np.ndarray:
    """Compute one shard's partial sum for each bootstrap resample of a histogram.

    All shards use the same seed to allocate draws across shards, and each then distributes its own
    draws over its values. Together, the two stages are equivalent to sampling with replacement.
    """
    total = shard_sizes.sum()
    shard_draws = np.random.default_rng(seed).multinomial(
        total, shard_sizes / total, num_resamples
    )
    shard_rng = np.random.default_rng([seed, shard_index + 1])
    return (
        shard_rng.multinomial(shard_draws[:, shard_index], counts / counts.sum())
        @ values
    )


def solve_donor_weights(
    donors: np.ndarray, targets: np.ndarray, penalties: np.ndarray, max_gap: float
) -> np.ndarray:
    """Solve for non-negative weights that sum to 1 and best fit each target in a batch.

    Minimizes ``|weights @ donors - target|^2 + sum(penalties * weights^2)`` with an interior-point
    method until the relative duality gap is at most ``max_gap``. An infinite penalty excludes a
    donor, and a problem with no eligible donors gets NaN weights. The input shapes are
    (problem, donor, wave), (problem, wave) and (problem, donor).
    """
    is_excluded = np.isinf(penalties)
    residuals = donors - targets[:, None, :]
    identity = np.eye(penalties.shape[1])
    # Adding 1 to every entry does not change the optimum because the weights sum to 1. The optimal
    # weights are then proportional to the non-negative x minimizing x @ hessian @ x / 2 - sum(x).
    hessian = residuals @ residuals.transpose(0, 2, 1) + 1
    hessian[is_excluded[:, :, None] | is_excluded[:, None, :]] = 0
    hessian += identity * np.where(is_excluded, 1.0, penalties)[:, None, :]
    linear_term = np.where(is_excluded, -1.0, 1.0)

    weights = np.full(penalties.shape, np.nan)
    unsolved = np.flatnonzero(~is_excluded.all(axis=1))
    primal, slacks = np.ones((2, len(unsolved), penalties.shape[1]))
    for _ in range(_MAX_NEWTON_STEPS):
        primal, slacks = _newton_step(
            hessian[unsolved], linear_term[unsolved], primal, slacks
        )
        candidate = np.where(is_excluded[unsolved], 0.0, primal)
        weights[unsolved] = candidate = candidate / candidate.sum(axis=1, keepdims=True)
        gradient = (hessian[unsolved] @ candidate[:, :, None])[:, :, 0]
        min_gradient = np.where(is_excluded[unsolved], np.inf, gradient).min(axis=1)
        is_solved = min_gradient >= (1 - max_gap) * (candidate * gradient).sum(axis=1)
        if is_solved.all():
            return weights
        unsolved = unsolved[~is_solved]
        primal = primal[~is_solved]
        slacks = slacks[~is_solved]
    raise ArithmeticError(
        f"{len(unsolved)} blends did not reach a duality gap of {max_gap}."
    )


def synthetic_paths(
    paths: np.ndarray,
    own_pools: np.ndarray,
    pools: dict[str, np.ndarray],
    event_wave: int,
    ridge: float,
    max_gap: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each agency's synthetic control path and effective number of donor agencies.

    ``paths`` is NaN where an agency is unrated. A placebo agency is first removed from its own
    donor pool, given by ``own_pools``. An agency with no donors gets NaN.
    """
    is_rated = ~np.isnan(paths)
    baseline = np.nanmean(paths[:, :event_wave], axis=1, keepdims=True)
    is_own_pool = own_pools[:, None] == pools["pool"]
    pool_sizes = pools["members"] - is_own_pool
    pool_baselines = (pools["level_sum"] - is_own_pool * baseline) / np.maximum(
        pool_sizes, 1
    )
    own_deviations = is_own_pool[:, :, None] * np.nan_to_num(paths - baseline)[:, None]
    deviation_sums = pools["deviation_sum"] - own_deviations
    rated_counts = pools["rated"] - is_own_pool[:, :, None] * is_rated[:, None]
    donors = pool_baselines[:, :, None] + deviation_sums / np.maximum(rated_counts, 1)

    fit_mask = is_rated[:, :event_wave]
    weights = solve_donor_weights(
        donors[:, :, :event_wave] * fit_mask[:, None],
        np.nan_to_num(paths[:, :event_wave]),
        np.where(pool_sizes > 0, ridge / np.maximum(pool_sizes, 1), np.inf),
        max_gap,
    )
    concentration = (np.square(weights) / np.maximum(pool_sizes, 1)).sum(axis=1)
    return (weights[:, None, :] @ donors)[:, 0], 1 / concentration


def _newton_step(
    hessian: np.ndarray, linear_term: np.ndarray, primal: np.ndarray, slacks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Take one Newton step towards the KKT conditions, keeping all variables positive.

    The conditions are ``slacks = hessian @ primal - linear_term`` and ``primal * slacks = 0``.
    """
    barrier = (
        _CENTRING_PARAMETER * (primal * slacks).mean(axis=1, keepdims=True) / primal
    )
    system = hessian + np.eye(primal.shape[1]) * (slacks / primal)[:, None, :]
    primal_step = np.linalg.solve(
        system, (barrier + linear_term)[:, :, None] - hessian @ primal[:, :, None]
    )[:, :, 0]
    slack_step = barrier - slacks - slacks / primal * primal_step
    max_decrease = np.maximum(-primal_step / primal, -slack_step / slacks).max(
        axis=1, keepdims=True
    )
    step_size = _STEP_TO_BOUNDARY / np.maximum(max_decrease, _STEP_TO_BOUNDARY)
    return primal + step_size * primal_step, slacks + step_size * slack_step
