"""Feature declarations: the columns a model may use and their feature types."""

from __future__ import annotations

from collections.abc import Mapping
from enum import StrEnum


class FeatureType(StrEnum):
    """Determines how a column is imputed, scaled and encoded."""

    QUANTITATIVE = "quantitative"
    CATEGORICAL = "categorical"
    BINARY = "binary"


FeatureSpec = Mapping[str, FeatureType]


def get_feature_columns(spec: FeatureSpec, *types: FeatureType) -> list[str]:
    """Return the columns of the given feature types (all types by default) in declaration order."""
    return [
        name
        for name, feature_type in spec.items()
        if FeatureType(feature_type) in (types or tuple(FeatureType))
    ]
