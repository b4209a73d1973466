"""Check analytic gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest


def assert_gradients(
    weights: dict, loss_and_grad_fn: Callable[[], tuple[float, dict]]
) -> None:
    """Randomly perturb the weights, then check each gradient along a random direction."""
    rng, eps = np.random.default_rng(0), 1e-6
    for name, weight in weights.items():
        weights[name] = weight + 0.2 * rng.standard_normal(weight.shape)
    gradients = loss_and_grad_fn()[1]
    assert gradients.keys() == weights.keys()
    for name, weight in list(weights.items()):
        direction = rng.standard_normal(weight.shape) * (gradients[name] != 0)
        losses = []
        for sign in (1, -1, 0):
            weights[name] = weight + sign * eps * direction
            losses.append(loss_and_grad_fn()[0])
        slope = (losses[0] - losses[1]) / (2 * eps)
        assert slope and (gradients[name] * direction).sum() == pytest.approx(
            slope, rel=1e-3
        ), name
