"""Likelihood-ratio test on a 2x2 contingency table.

``a`` counts the cases with both an entity and an event, ``b`` those with the event only, ``c``
those with the entity only and ``d`` the rest. See Huang, Zalkikar and Tiwari, "A Likelihood Ratio
Test Based Method for Signal Detection", Journal of the American Statistical Association, 2011.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_likelihood_term(count: Column, total: Column) -> Column:
    """Return ``count * ln(count / total)``, or null where the logarithm is undefined."""
    return count * F.log(F.try_divide(count, total))


def likelihood_terms(a: Column, b: Column, c: Column, d: Column) -> dict[str, Column]:
    """Return the log-likelihood ratio ``llr`` (null when ``c`` is 0) and its three terms."""
    aterm = log_likelihood_term(a, a + b)
    cterm = log_likelihood_term(c, c + d)
    acterm = log_likelihood_term(a + c, a + b + c + d)
    return {
        "aterm": aterm,
        "cterm": cterm,
        "acterm": acterm,
        "llr": aterm + cterm - acterm,
    }


def is_over_reported(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Check if the pair is more frequent than expected; the LLR is positive in either direction."""
    # Cast to decimal because the product of two counts can overflow a bigint.
    return a.cast("decimal(19, 0)") * d > c.cast("decimal(19, 0)") * b
