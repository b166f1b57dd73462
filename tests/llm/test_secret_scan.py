"""All credentials in this module are synthetic test data."""

import dataclasses
import hashlib
import random
import re
import string
import uuid

import numpy as np
import pytest

from quintrel.llm.char_network import FRAME_CHARS, CharNetwork
from quintrel.sources.tables import read_table


def base_spans(text):
    rules = [
        (
            "assign",
            r"""(?ai:(?:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    matches = [
        (kind, match, min_length)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match, min_length in matches
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    codes = rng.integers(256, size=(6, FRAME_CHARS))
    labels = np.arange(6) % 2
    weights = [
        weight.astype(float)
        for weight in dataclasses.astuple(CharNetwork.train(codes, labels, steps=0))
    ]
    network = CharNetwork(*weights)

    def compute_loss():
        return np.mean(
            np.logaddexp(0, network.logits(codes)) - labels * network.logits(codes)
        )

    for weight, gradient in zip(weights, network.gradients(codes, labels)):
        perturbation = 1e-8 * rng.normal(size=weight.shape)
        baseline_loss = compute_loss()
        weight += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3, abs=1e-15
        )
        weight -= perturbation
