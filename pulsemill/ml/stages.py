"""Base class and persistence helpers for this package's pipeline stages."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial
from typing import Any, ClassVar, TypeVar

from pyspark.ml import PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import SparkSession

from pulsemill.runtime import files
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import run_concurrently

StageType = TypeVar("StageType")


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


class StageWriter(DefaultParamsWriter):
    """Writes parameters in Spark ML's format, without starting a Python worker per core as the default writer does."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        create_local_dataframe(
            self.sparkSession, [(metadata,)], "value string"
        ).write.text(f"{path}/metadata")


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that is configured with keyword arguments and stores all of its state in params."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**settings)

    def get(self, name: str) -> Any:
        """Return a parameter's value, or its default."""
        return self.getOrDefault(name)

    def choice(self, name: str, *allowed: str) -> str:
        """Return a parameter's value after checking that it is one of ``allowed``."""
        if self.get(name) not in allowed:
            raise ValueError(f"{name} must be one of {allowed}, got {self.get(name)!r}")
        return self.get(name)

    def write(self) -> StageWriter:
        return StageWriter(self)


def find_stage(model: PipelineModel, stage_type: type[StageType]) -> StageType:
    """Return the first stage of the given type in a fitted pipeline."""
    for stage in model.stages:
        if isinstance(stage, stage_type):
            return stage
    raise ValueError(f"the pipeline has no {stage_type.__name__}")


def stage_path(model_path: str, index: int) -> str:
    """Return the path where ``save_model`` writes the stage at ``index``."""
    return f"{model_path}/stage-{index}"


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    path: str,
    settings: Mapping | None = None,
) -> None:
    """Save a fitted pipeline's stages concurrently to a new directory, which is published only once complete.

    The training ``settings``, if given, are written alongside the stages as ``settings.json``.
    """

    def write_model(output_dir: str) -> None:
        run_concurrently(
            spark,
            {
                i: partial(stage.save, stage_path(output_dir, i))
                for i, stage in enumerate(model.stages)
            },
        )
        if settings:
            files.write_bytes(
                spark,
                f"{output_dir}/settings.json",
                json.dumps(settings, indent=2).encode(),
            )

    files.publish(spark, path, write_model)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a pipeline saved by ``save_model``. Its predictions are identical to the original's."""
    n_stages = sum(name.startswith("stage-") for name in files.list_names(spark, path))
    if not n_stages:
        raise FileNotFoundError(f"there is no model at {path}")
    loaders = {
        i: partial(DefaultParamsReader.loadParamsInstance, stage_path(path, i), spark)
        for i in range(n_stages)
    }
    return PipelineModel(list(run_concurrently(spark, loaders).values()))
