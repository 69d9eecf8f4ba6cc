"""Joint fitting of the grammar weights and calibration on a bounded sample of labelled texts.

A match's weight is the product of the weights on its arc. Only a few distinct products occur, and each defines a
pattern. Texts are represented by their match counts per pattern, so they need no reparsing as the weights change.
"""

from dataclasses import astuple

import numpy as np

from orderpulse.llm.toxicity.grammar import (
    MATCH_ROLES,
    GrammarWeights,
    build_clause_grammar,
)
from orderpulse.llm.toxicity.transducers import CompiledTransducer

# L2 penalties that regularise the calibration and the log-weights towards their initial values.
CALIBRATION_RIDGE, WEIGHT_RIDGE = 0.5, 4.0

MAX_STEPS, TOLERANCE = 200, 1e-8

# One prime per grammar weight, so factorising an arc's product identifies the weights it includes.
_PRIMES = (2, 3, 5, 7, 11, 13)


def build_pattern_grammar() -> tuple[CompiledTransducer, np.ndarray]:
    """Return the grammar with pattern IDs in place of match weights, and a mask of the weights each pattern includes."""
    prime_grammar = build_clause_grammar(GrammarWeights(*_PRIMES))
    products = np.unique(
        prime_grammar.weights[np.isin(prime_grammar.written, MATCH_ROLES)]
    )
    return (
        prime_grammar._replace(
            weights=np.searchsorted(products, prime_grammar.weights)
        ),
        products[:, None] % _PRIMES == 0,
    )


def fit_weights(
    match_counts: np.ndarray,
    patterns: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    initial: tuple[GrammarWeights, tuple],
) -> tuple[GrammarWeights, tuple[float, ...]]:
    """Fit the weights and calibration by minimising logistic loss, regularised towards ``initial``.

    Uses Gauss-Newton with step halving. ``match_counts`` has one row per text and one column per pattern.
    ``lengths`` holds the calibration's length feature for each text.
    """
    n_weights = patterns.shape[1]
    prior = np.concatenate([np.log(astuple(initial[0])), initial[1]])
    ridge = np.where(np.arange(len(prior)) < n_weights, WEIGHT_RIDGE, CALIBRATION_RIDGE)

    def compute_log_odds_and_jacobian(
        params: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        calibration = params[n_weights:]
        weighted_counts = match_counts * np.exp(patterns @ params[:n_weights])
        evidence = weighted_counts.sum(axis=1, keepdims=True)
        features = np.column_stack([np.ones(len(lengths)), np.log1p(evidence), lengths])
        return features @ calibration, np.hstack(
            [calibration[1] * weighted_counts @ patterns / (1 + evidence), features]
        )

    def compute_loss(params: np.ndarray) -> float:
        margins = (2 * labels - 1) * compute_log_odds_and_jacobian(params)[0]
        return np.logaddexp(0, -margins).sum() + ridge @ (params - prior) ** 2 / 2

    params = prior.copy()
    for _ in range(MAX_STEPS):
        log_odds, jacobian = compute_log_odds_and_jacobian(params)
        probabilities = (1 + np.tanh(log_odds / 2)) / 2
        hessian = (
            jacobian.T * (probabilities * (1 - probabilities))
        ) @ jacobian + np.diag(ridge)
        step = np.linalg.solve(
            hessian, jacobian.T @ (probabilities - labels) + ridge * (params - prior)
        )
        while np.abs(step).max() > TOLERANCE and compute_loss(
            params - step
        ) > compute_loss(params):
            step /= 2
        if np.abs(step).max() <= TOLERANCE:
            break
        params -= step
    return GrammarWeights(*np.exp(params[:n_weights]).tolist()), tuple(
        params[n_weights:].tolist()
    )
