"""Noisy-OR multiple-instance learning: only bags are labeled, and a bag is positive if any instance is.

An instance's score is the sigmoid of a bias plus its feature weights, rescaled so that an instance
with no features scores exactly 0. Otherwise, any sufficiently large bag would be positive. A bag is
negative only if all its instances are negative and the *leak* term is inactive. The leak accounts for
positive bags that no feature explains.
"""

from dataclasses import dataclass

import numpy as np

from filedocket.llm.boosting import sigmoid

# Feature weights must roughly offset this bias for an instance to score highly, which suppresses weak evidence.
BIAS = -4.0


@dataclass(frozen=True)
class Bags:
    """A sparse representation of ``count`` bags, storing only instances with at least one feature.

    Entry ``i`` records that instance ``hit_instance[i]`` has feature ``hit_feature[i]``.
    """

    hit_feature: np.ndarray
    hit_instance: np.ndarray
    instance_bag: np.ndarray
    count: int


@dataclass(frozen=True)
class NoisyOr:
    """A noisy-OR model, with one weight per feature and the log-odds of the leak."""

    weights: np.ndarray
    leak: float

    def scores(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probabilities for instances and for bags."""
        _, instance_hazards, bag_hazards = self.forward(bags)
        return -np.expm1(-instance_hazards), -np.expm1(-bag_hazards)

    def forward(self, bags: Bags) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the instance logits, instance hazards and bag hazards, where a hazard is ``-log P(negative)``."""
        logits = BIAS + np.bincount(
            bags.hit_instance, self.weights[bags.hit_feature], len(bags.instance_bag)
        )
        hazards = np.logaddexp(0, logits) - np.logaddexp(0, BIAS)
        return (
            logits,
            hazards,
            np.bincount(bags.instance_bag, hazards, bags.count)
            + np.logaddexp(0, self.leak),
        )


def fit_noisy_or(
    bags: Bags,
    labels: np.ndarray,
    n_features: int,
    *,
    penalty: float = 0.6,
    steps: int = 400
) -> NoisyOr:
    """Fit the model by maximizing the log-likelihood of the bag labels with an L1 ``penalty`` on the weights.

    Weights are constrained to be non-negative, so benign features cannot cancel out a predictive one. The
    optimizer is Adam with a large epsilon, which slows updates for features with little evidence.
    Well-supported features therefore explain a bag first, so incidental co-occurring features gain no weight.
    The penalty is warmed up gradually because it would initially outweigh the evidence in a small training set.
    """
    parameters = np.append(np.zeros(n_features), -3.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(steps):
        logits, _, hazards = NoisyOr(parameters[:-1], parameters[-1]).forward(bags)
        bag_grads = np.where(
            labels == 1, -1 / np.expm1(np.clip(hazards, 1e-9, 50)), 1.0
        )
        hit_grads = (bag_grads[bags.instance_bag] * sigmoid(logits))[bags.hit_instance]
        weight_grads = (
            np.bincount(bags.hit_feature, hit_grads, n_features)
            + penalty * min(1.0, 4 * step / steps) ** 2
        )
        gradient = np.append(weight_grads, bag_grads.sum() * sigmoid(parameters[-1]))
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters = parameters - 0.3 * first_moment / (np.sqrt(second_moment) + 1.0)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return NoisyOr(parameters[:-1], float(parameters[-1]))
