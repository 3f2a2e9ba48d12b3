"""Expressions over numeric arrays: one-hot encoding, softmax and argmax."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName, to_column, literal_array


def to_array_column(df: DataFrame, name: str) -> Column:
    """Return a column of ``df`` as an array, whether it holds arrays or ML vectors."""
    return (
        vector_to_array(F.col(name))
        if isinstance(df.schema[name].dataType, VectorUDT)
        else F.col(name)
    )


def vector_element(vector: ColumnOrName, index: int) -> Column:
    """Return the element of an ML vector at the 0-based ``index``, or null if it is out of bounds."""
    return F.get(vector_to_array(to_column(vector)), index)


def vocabulary_position(value: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """Return the 1-based position in ``vocabulary`` of a value cast to string, or 0 if it is null or unknown."""
    position = F.array_position(
        literal_array(vocabulary, "string"), to_column(value).cast("string")
    )
    return F.coalesce(position.cast("int"), F.lit(0))


def one_hot(index: ColumnOrName, size: int) -> Column:
    """Return an array of ``size`` doubles with 1 at ``index``, or all zeros if the index is null or out of range."""
    index = to_column(index).cast("int")
    leading_zeros, trailing_zeros = (
        F.array_repeat(F.lit(0.0), count) for count in (index, size - 1 - index)
    )
    encoded = F.concat(leading_zeros, F.array(F.lit(1.0)), trailing_zeros)
    return F.when(index.between(0, size - 1), encoded).otherwise(
        F.array_repeat(F.lit(0.0), size)
    )


def one_hot_fixed(value: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """One-hot encode with a fixed vocabulary, reserving index 0 for null and unknown values."""
    return one_hot(vocabulary_position(value, vocabulary), len(vocabulary) + 1)


def concat_feature_arrays(*arrays: Column) -> Column:
    """Concatenate array expressions that generate a lot of code, such as the blocks of a feature vector.

    Whole-stage code generation would put all of that code in one method, too large for the JVM to
    JIT-compile and therefore ten times slower. Adding a lambda, here a no-op over an empty array, makes
    Spark generate the projection separately, split into small methods.
    """
    return F.concat(*arrays, F.transform(F.array(), lambda x: x))


def array_sum(numbers: ColumnOrName) -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def log_softmax(logits: ColumnOrName) -> Column:
    """Return the numerically stable log-softmax of an array of logits."""
    # Repeat each scalar instead of referencing it in the lambda, so Spark computes it once rather than per element.
    size = F.size(logits)
    shifted = F.zip_with(
        logits,
        F.array_repeat(F.array_max(logits), size),
        lambda x, max_logit: x - max_logit,
    )
    log_sum_exp = F.log(array_sum(F.transform(shifted, lambda x: F.exp(x))))
    return F.zip_with(
        shifted, F.array_repeat(log_sum_exp, size), lambda x, log_norm: x - log_norm
    )


def softmax(logits: ColumnOrName) -> Column:
    """Convert an array of logits to probabilities that sum to 1."""
    return F.transform(log_softmax(logits), lambda x: F.exp(x))


def argmax(scores: ColumnOrName) -> Column:
    """Return the 0-based index of an array's largest element. Ties resolve to the first occurrence."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def top_class(
    probabilities: ColumnOrName, class_names: Sequence[str], digits: int | None = 3
) -> Column:
    """Return the most probable class as a struct of ``pred_class`` and ``pred_proba``."""
    probability = F.array_max(probabilities)
    return F.struct(
        F.get(literal_array(class_names, "string"), argmax(probabilities)).alias(
            "pred_class"
        ),
        (probability if digits is None else F.bround(probability, digits)).alias(
            "pred_proba"
        ),
    )
