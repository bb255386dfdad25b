"""Multiple-instance logistic regression: a bag is positive if any of its instances is.

An instance with logit z is positive with probability sigmoid(z). Its *hazard* is
-log(1 - sigmoid(z)), so hazards are additive within a bag and the noisy-OR is 1 - exp(-sum).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_STEPS = 300
_STEP_SIZE = 0.5
_INITIAL_LEAK = -5.0
_MIN_LOGIT = -14.0


class Bags(NamedTuple):
    """Labeled bags of instances with sparse features."""

    labels: np.ndarray
    # Number of instances without features in each bag.
    featureless: np.ndarray
    # Bag index of each instance that has features.
    bag: np.ndarray
    # Instance and feature indices of each feature occurrence (COO format).
    instance: np.ndarray
    feature: np.ndarray


def hazards(logits: np.ndarray) -> np.ndarray:
    """Return each instance's hazard, the softplus of its logit."""
    return np.logaddexp(0, logits)


def probability(hazard: np.ndarray) -> np.ndarray:
    """Return the probability that an instance or bag with the given hazard is positive."""
    return 0.0 - np.expm1(-hazard)


def loss_gradient(
    bags: Bags, weights: np.ndarray, bias: float, leak: float
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to the weights, bias and leak."""
    instance_hazards = hazards(
        bias + np.bincount(bags.instance, weights[bags.feature], len(bags.bag))
    )
    bag_hazards = np.bincount(
        bags.bag, instance_hazards, len(bags.labels)
    ) + bags.featureless * hazards(bias)
    grad_hazard = 1 - bags.labels / probability(bag_hazards + hazards(leak))
    grad_logit = grad_hazard[bags.bag] * probability(instance_hazards)
    grad_bias = grad_logit.sum() + grad_hazard @ bags.featureless * probability(
        hazards(bias)
    )
    grad_leak = grad_hazard.sum() * probability(hazards(leak))
    grad_weights = np.bincount(bags.feature, grad_logit[bags.instance], len(weights))
    return np.append(grad_weights, [grad_bias, grad_leak])


def fit(
    bags: Bags, confidence: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by projected gradient descent with normalized steps.

    A feature with higher ``confidence``, in (0, 1], gets a larger initial weight and a smaller L1
    penalty. Weights are non-negative, so harmless words cannot outweigh a harmful one.

    Every bag also has a latent instance whose logit is the *leak*. It accounts for labels that no
    feature explains, which would otherwise inflate the bias and make large bags score as positive.
    """
    num_instances = len(bags.bag) + bags.featureless.sum()
    parameters = np.append(2 * confidence, [-np.log(num_instances + 1), _INITIAL_LEAK])
    lower_bounds = np.append(np.zeros_like(confidence), [_MIN_LOGIT, _MIN_LOGIT])
    scale = np.zeros_like(parameters)
    for progress in np.arange(_STEPS) / _STEPS:
        gradient = loss_gradient(bags, parameters[:-2], *parameters[-2:])
        # Warm up the penalty so the leak does not absorb all positive labels from the start.
        gradient[:-2] -= l1_penalty * np.log(confidence) * min(1, 3 * progress)
        scale = np.maximum(0.9 * scale, np.abs(gradient))
        parameters -= _STEP_SIZE * (1 - progress) * gradient / (scale + 1e-9)
        np.maximum(parameters, lower_bounds, out=parameters)
    return parameters[:-2], float(parameters[-2])
