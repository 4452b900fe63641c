"""Resample documents to reach target token shares over soft domain labels, using SQL functions.

A document with ``n`` tokens, memberships ``p`` and sampling rate ``r`` is expected to add
``r n p[k]`` tokens to domain ``k``. The rates are fitted by projected gradient descent on the
squared errors between those totals and their targets, each divided by the domain's available
tokens. Each step is one aggregation over all documents, and only the per-domain totals are
collected to the driver.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.llm.domains import DomainClassifier
from geneweft.llm.prefilter import bloom_semi_join, bloom_anti_join
from geneweft.operators.joins import join_lookup
from geneweft.operators.reshape import quoted
from geneweft.sources.scratch import materialize, release

# Steps between materializations of the rates; in between, they are replayed from the gradients.
_STEPS_PER_TABLE = 16
# Number of initial steps that may use a spectral step size. Such a step is accepted if its error
# does not exceed the largest recent error.
_POWER_ITERATIONS = 32
_ERROR_HISTORY_SIZE = 10
_MAX_STEP_SIZE = 1e6


class MissedTargets(UserWarning):
    """Some domains miss their targets even with the best rates that the bounds allow."""


@dataclass(frozen=True)
class Mixture:
    """Configuration of the target domain mixture."""

    # The weight of each domain. Defaults to the domain's size to the power ``smoothing``, which
    # upweights small domains.
    weights: Mapping[str, float] | None = None
    smoothing: float = 0.7
    # The weight of each domain missing from ``weights``. If None, those domains get zero weight,
    # and every key of ``weights`` must be a known domain.
    other_weight: float | None = None
    # The size of the mixture, as a multiple of the corpus token count. None means downsampling to
    # the largest size at which the weights can be met with no rate above 1.
    budget: float | None = 1.0
    # Downsampling keeps at least ``least_share`` of the tokens, even if the scarcest domains then
    # miss their targets. It only goes that far for domains that together hold ``sizeable_share``.
    # Below that, the allowed drop scales with the square of their share, so an outlier document,
    # or classifier noise for an absent domain, drops almost nothing.
    least_share: float = 0.5
    sizeable_share: float = 0.1
    # The maximum expected number of copies of a document; 1 disables upsampling.
    max_rate: float = math.inf
    # Convergence tolerance, as a fraction of the mixture size. The fit stops when all totals are
    # within it of their targets, or change by at most a hundredth of it. It raises an error if it
    # has not converged after ``max_steps``.
    tolerance: float = 1e-4
    max_steps: int = 2000
    seed: int = 0

    def targets(
        self, domains: Sequence[str], available: Sequence[float]
    ) -> list[float]:
        """Return each domain's target token count, given the tokens available in the corpus."""
        if self.weights is None:
            weights = [tokens**self.smoothing for tokens in available]
        else:
            weights = [
                self.weights.get(domain, self.other_weight or 0.0) for domain in domains
            ]
            unknown_domains = self.other_weight is None and set(self.weights) - set(
                domains
            )
            if unknown_domains or min(weights) < 0 or not any(weights):
                raise ValueError(
                    f"weights must be positive, and be named after some of {domains}"
                )
        if self.budget is None:
            scale = self._thinned_scale(available, weights)
        else:
            scale = self.budget * sum(available) / (sum(weights) or 1)
        return [scale * weight for weight in weights]

    def _thinned_scale(
        self, available: Sequence[float], weights: Sequence[float]
    ) -> float:
        """Bisect for the fewest tokens per unit weight that exhaust a domain within drop limits."""
        domain_caps = [
            (tokens, tokens / weight)
            for tokens, weight in zip(available, weights)
            if weight
        ]
        caps = [cap for _, cap in domain_caps] or [0.0]
        low = min(caps)
        high = max(caps)
        total = sum(tokens for tokens, _ in domain_caps)
        while low < (mid := (low + high) / 2) < high:
            exhausted = sum(tokens for tokens, cap in domain_caps if cap <= mid)
            dropped = sum(
                tokens * (1 - mid / cap) for tokens, cap in domain_caps if cap > mid
            )
            drop_factor = min(1.0, exhausted / (self.sizeable_share * total)) ** 2
            is_feasible = dropped <= (1 - self.least_share) * total * drop_factor
            low, high = (low, mid) if is_feasible else (mid, high)
        return high


def fit_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture = Mixture()
) -> DataFrame:
    """Return ``(doc_id, n_tokens, domain, posterior, rate, n_copies, targets, reached)`` per id.

    ``posterior`` is ordered like ``classifier.domains``, and ``domain`` is the most likely one,
    with ties going to the first. ``n_copies`` is ``rate`` stochastically rounded using a hash of
    the id, so it is unbiased and deterministic. ``targets`` and ``reached`` list each domain's
    target and expected token counts. Infeasible targets are approached as closely as the rate
    bounds allow, with a ``MissedTargets`` warning.

    A null or blank text has no tokens; its memberships are the priors, which determine its rate.
    Texts are never truncated. Rows with the same id, including null, count as one document with
    their combined tokens. Other columns are ignored, regardless of name. Empty input gives an empty
    result.
    """
    rates = solve_rates(classifier.posteriors(docs), classifier.domains, mixture)
    top_domain_index = F.array_position("posterior", F.array_max("posterior")).cast(
        "int"
    )
    uniform = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "doc_id"), 11
    ) / float(1 << 53)
    return rates.select(
        "doc_id",
        "n_tokens",
        F.element_at(F.lit(list(classifier.domains)), top_domain_index).alias("domain"),
        "posterior",
        "rate",
        F.floor(F.col("rate") + uniform).alias("n_copies"),
        "targets",
        "reached",
    )


def resample(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture = Mixture()
) -> DataFrame:
    """Emit each row of ``docs``, with all columns, ``n_copies`` times (see ``fit_rates``)."""
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("id")).alias("key")
    rates = fit_rates(docs, classifier, mixture)
    changed = materialize(rates.filter("n_copies != 1").select(join_key, "n_copies"))
    rows = docs.select(join_key, F.struct(*map(quoted, docs.columns)).alias("row"))
    # The Bloom filter lets rows that are kept exactly once bypass the join.
    resampled = (
        join_lookup(bloom_semi_join(rows, changed, "key"), changed, "key", "left")
        .filter("n_copies IS DISTINCT FROM 0")
        .selectExpr("row", "explode(sequence(1, coalesce(n_copies, 1)))")
    )
    return resampled.select("row.*").union(
        bloom_anti_join(rows, changed, "key").select("row.*")
    )


def solve_rates(
    memberships: DataFrame, domains: Sequence[str], mixture: Mixture
) -> DataFrame:
    """Add ``rate``, ``targets`` and ``reached`` to rows with ``n_tokens`` and a ``posterior``.

    Each domain's error is scaled by its available tokens, and each document's step by its token
    count. With this scaling a step size of 1 is safe, and exact for one-hot memberships. It is far
    too small for a domain whose rates are at a bound, so the initial step sizes are estimated from
    the curvature along the previous step (Birgin, Martínez and Raydan, "Nonmonotone spectral
    projected gradient methods on convex sets", 2000). If the fit has not converged by then, it
    continues with Nesterov momentum, restarting whenever the error increases. Totals are linear in
    the rates, so the gradient at the look-ahead point needs no extra pass over the data.
    """
    max_rate = float(
        min(mixture.max_rate, 1) if mixture.budget is None else mixture.max_rate
    )
    init_rate = (
        max_rate if mixture.budget is None else float(min(mixture.budget, max_rate))
    )
    state_df = materialize(
        memberships.withColumn("state", _make_state(F.lit(init_rate), F.lit(init_rate)))
    )
    available, _ = _evaluate_state(
        state_df, _make_state(F.lit(1.0), F.lit(1.0)), len(domains)
    )
    targets = mixture.targets(domains, available)
    # Cap the targets: an unreachable one would only pull in documents with marginal membership.
    capped_targets = [
        tokens and min(target, max_rate * tokens)
        for target, tokens in zip(targets, available)
    ]
    abs_tol = mixture.tolerance * sum(capped_targets)
    scales = [max(tokens, 1.0) for tokens in available]

    def scaled_sq_dist(left: list[float], right: list[float]) -> float:
        return sum((x - y) ** 2 / scale for x, y, scale in zip(left, right, scales))

    totals = prev_totals = [init_rate * tokens for tokens in available]
    steps, errors, n_steps, since_restart, step_size = (
        [],
        [scaled_sq_dist(totals, capped_targets)],
        0,
        0,
        1.0,
    )
    while math.dist(totals, capped_targets) > abs_tol:
        if n_steps == mixture.max_steps:
            raise ArithmeticError(
                f"the rates still move after {n_steps} steps; raise max_steps"
            )
        n_steps += 1
        if len(steps) == _STEPS_PER_TABLE:
            prev_df = state_df
            state_df = materialize(
                state_df.withColumn("state", _replay_steps(steps, max_rate))
            )
            release(prev_df)
            steps = []
        momentum = max(since_restart - 1, 0) / (since_restart + 2)
        gradient = [
            step_size * (current + momentum * (current - previous) - target) / scale
            for current, previous, target, scale in zip(
                totals, prev_totals, capped_targets, scales
            )
        ]
        trial_steps = [*steps, [*gradient, momentum]]
        new_totals, sq_step_norm = _evaluate_state(
            state_df, _replay_steps(trial_steps, max_rate), len(domains)
        )
        if step_size > 1 and scaled_sq_dist(new_totals, capped_targets) > max(
            errors[-_ERROR_HISTORY_SIZE:]
        ):
            step_size = max(step_size / 4, 1.0)
            continue
        steps, prev_totals, totals = trial_steps, totals, new_totals
        errors.append(scaled_sq_dist(totals, capped_targets))
        # Momentum takes a few steps to build up; until then, slow progress is not convergence.
        warming_up = sq_step_norm > 0 and n_steps < 2 * _POWER_ITERATIONS
        stalled = math.dist(totals, prev_totals) <= abs_tol / 100 and not warming_up
        if (
            n_steps < _POWER_ITERATIONS
            and sq_step_norm
            and (curvature := scaled_sq_dist(totals, prev_totals))
        ):
            step_size = min(max(sq_step_norm / curvature, 1.0), _MAX_STEP_SIZE)
        # Only stop after a unit step without momentum; any other stall may be a turning point.
        elif stalled and step_size == 1 and not momentum:
            break
        else:
            step_size = 1.0
            since_restart = (
                0 if stalled or errors[-1] > errors[-2] else since_restart + 1
            )

    missed = [
        f"{domain} gets {total:.0f} of {target:.0f} tokens"
        for domain, total, target in zip(domains, totals, targets)
        if abs(total - target) > abs_tol
    ]
    if missed:
        warnings.warn("; ".join(missed), MissedTargets, stacklevel=2)
    summary_cols = {"targets": F.lit(targets), "reached": F.lit(totals)}
    return state_df.withColumns(
        {"rate": _replay_steps(steps, max_rate)["rate"], **summary_cols}
    ).drop("state")


def _make_state(rate: Column, previous: Column) -> Column:
    return F.struct(rate.alias("rate"), previous.alias("previous"))


def _replay_steps(steps: list[list[float]], max_rate: float) -> Column:
    """Apply ``steps`` to a document's state. Each lists per-domain gradients, then a momentum."""
    if not steps:
        return F.col("state")
    n_domains = len(steps[0]) - 1

    def apply_step(state: Column, step: Column) -> Column:
        lookahead = state["rate"] + step[n_domains] * (
            state["rate"] - state["previous"]
        )
        gradient_terms = F.transform("posterior", lambda prob, k: prob * step[k])
        updated = F.aggregate(gradient_terms, lookahead, lambda rate, term: rate - term)
        return _make_state(
            F.least(F.greatest(updated, F.lit(0.0)), F.lit(max_rate)), state["rate"]
        )

    steps_sql = ", ".join(
        f"array({', '.join(f'{value:.17e}D' for value in step)})" for step in steps
    )
    return F.aggregate(F.expr(f"array({steps_sql})"), "state", apply_step)


def _evaluate_state(
    df: DataFrame, state: Column, n_domains: int
) -> tuple[list[float], float]:
    """Return the expected tokens per domain and the token-weighted sum of squared rate changes."""
    rates = df.select("n_tokens", "posterior", F.inline(F.array(state)))
    sums = rates.selectExpr(
        *(f"sum(rate * n_tokens * posterior[{k}])" for k in range(n_domains)),
        "sum(n_tokens * pow(rate - previous, 2))",
    ).first()
    *totals, sq_step_norm = (total or 0.0 for total in sums)
    return totals, sq_step_norm
