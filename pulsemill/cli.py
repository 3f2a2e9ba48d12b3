"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs import (
    churn_data,
    churn_model,
    churn_study,
    comment_model,
    comment_study,
    feature_encoding,
    feed_report,
    feed_streams,
    images,
    portal,
    search_log,
    stored_networks,
    user_classifier,
)
from pulsemill.plans.registry import all_queries
from pulsemill.runtime.session import build_session

Job = Callable[..., DataFrame]

# argparse options by type annotation. Parameters of other types, such as an encoder, can only be passed from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[float] | None": {"type": float, "nargs": "+"},
}


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a registered query against a directory of tables."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; there are: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


JOBS: Sequence[Job] = (
    run_query,
    feed_report.run_feed_report,
    comment_study.run_export_load,
    comment_study.run_comment_study,
    comment_model.run_comment_training,
    comment_model.run_comment_forecast,
    feature_encoding.run_feature_encoding,
    churn_data.run_churn_sample,
    churn_study.run_boosted_study,
    churn_study.run_model_comparison,
    churn_model.run_churn_training,
    churn_model.run_churn_scoring,
    stored_networks.run_network_training,
    user_classifier.run_user_classifier,
    feed_streams.run_message_publish,
    feed_streams.run_message_decoding,
    feed_streams.run_message_features,
    feed_streams.run_online_regression,
    feed_streams.run_topic_learning,
    feed_streams.run_churn_stream,
    portal.run_catalog_ingest,
    portal.run_catalog_reembed,
    portal.run_catalog_refresh,
    portal.run_vector_search,
    portal.run_text_search,
    search_log.run_click_log,
    search_log.run_log_merge,
    search_log.run_click_metrics_stream,
    images.run_image_index,
    images.run_image_training,
    images.run_image_scoring,
)


def _get_settings_classes(job: Job) -> dict[str, type]:
    """Return a job's settings dataclasses by parameter name. Their fields are also exposed as CLI arguments."""
    params = inspect.signature(job).parameters.values()
    return {
        param.name: type(param.default)
        for param in params
        if dataclasses.is_dataclass(param.default)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="pulsemill")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        name = job.__name__.removeprefix("run_").replace("_", "-")
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        callables = [job, *_get_settings_classes(job).values()]
        for param in (
            p for func in callables for p in inspect.signature(func).parameters.values()
        ):
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(param.annotation)
            if kwargs is None:
                continue
            if param.default is param.empty:
                subparser.add_argument(param.name, **kwargs)
            else:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=param.default, help="default: %(default)s", **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    job_kwargs = vars(build_parser().parse_args(argv))
    job = job_kwargs.pop("job")
    output_path = job_kwargs.pop("output")
    for name, settings_cls in _get_settings_classes(job).items():
        field_names = [
            field.name
            for field in dataclasses.fields(settings_cls)
            if field.name in job_kwargs
        ]
        job_kwargs[name] = settings_cls(
            **{field: job_kwargs.pop(field) for field in field_names}
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pulsemill").setLevel(logging.INFO)
    result_df = job(build_session(), **job_kwargs)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
