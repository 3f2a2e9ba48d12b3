"""Fixtures shared by the corpus tests."""

import pytest

from pulsemill.llm import decontamination


@pytest.fixture
def fitted_spaces(monkeypatch):
    """Capture the latent spaces fitted by leak searches during a test."""
    spaces = []
    original_fit = decontamination.fit_latent_spaces

    def fit_and_record(*args):
        fitted = original_fit(*args)
        spaces.extend(fitted)
        return fitted

    monkeypatch.setattr(decontamination, "fit_latent_spaces", fit_and_record)
    return spaces
