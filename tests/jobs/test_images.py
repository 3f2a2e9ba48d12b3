"""Tests for the image jobs, using Spark's image data source and NumPy as references."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulsemill.jobs.images import run_image_index, run_image_scoring, run_image_training
from pulsemill.operators.images import ACCEPTED_TYPES
from pulsemill.plans.images import queries
from tests.helpers import plain
from tests.helpers.pictures import decode_with_spark, encode_png
from tests.helpers.tables import (
    assert_same_rows,
    to_pandas,
    read_parquet_pandas,
    read_parquet_records,
    collect_tuples,
)


@pytest.fixture(scope="module")
def files(data_dir):
    return {
        row["file_path"]: row for row in read_parquet_records(data_dir, "image_files")
    }


@pytest.fixture(scope="module")
def images(spark, files, tmp_path_factory):
    """Decode the image files with Spark, skipping truncated ones."""
    end_markers = (b"IEND\xaeB`\x82", b"\xff\xd9")
    complete_files = {
        path: row["file_bytes"]
        for path, row in files.items()
        if row["file_bytes"].endswith(end_markers)
    }
    return decode_with_spark(spark, complete_files, tmp_path_factory.mktemp("images"))


@pytest.fixture(scope="module")
def labels(files):
    matches = (
        re.fullmatch(r"(train|test)/([^/]+)/[^/]*\.(?i:png|jpg|jpeg)", path)
        for path in files
    )
    return {match[0]: match.groups() for match in matches if match}


@pytest.fixture(scope="module")
def stored(data_dir):
    return next(
        row
        for row in read_parquet_records(data_dir, "network_models")
        if row["model_name"] == "image_net"
    )


def pixels(image):
    def resample(line):
        return np.interp(
            (np.arange(32) + 0.5) * len(line) / 32 - 0.5, np.arange(len(line)), line
        )

    return (
        np.apply_along_axis(
            resample, 1, np.apply_along_axis(resample, 0, image)
        ).ravel()
        / 255
    )


def predict_class_probabilities(model, image):
    probabilities = plain.softmax(
        plain.logits(model["layers"], model["weights"], pixels(image))
    )
    return dict(zip(model["class_names"], probabilities, strict=True))


def test_folder_index(spark, data_dir, images, labels):
    classes = sorted({name for _, name in labels.values()})
    sizes = {path: image.shape[:2] for path, image in images.items()}
    expected = [
        (
            path,
            split,
            name,
            classes.index(name),
            path in images,
            *sizes.get(path, (None, None)),
        )
        for path, (split, name) in labels.items()
    ]
    assert_same_rows(queries.image_folder_index(spark, data_dir), expected)


def test_preprocess(spark, data_dir, files, images):
    rows = collect_tuples(queries.image_preprocess(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(
        p for p in images if files[p]["content_type"] in ACCEPTED_TYPES
    )
    for path, height, width, values in rows:
        assert (height, width) == images[path].shape[:2]
        assert np.abs(values - pixels(images[path])).max() < (
            1e-6 if b"PNG" in files[path]["file_bytes"][:4] else 0.02
        )


def test_batch_scoring(spark, data_dir, files, images, stored):
    rows = collect_tuples(queries.image_batch_scoring(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(files)
    for path, *result in rows:
        if files[path]["content_type"] not in ACCEPTED_TYPES:
            assert result == ["rejected", None, None]
        elif path not in images:
            assert result == ["unreadable", None, None]
        else:
            expected = predict_class_probabilities(stored, images[path])
            tolerance = 0.00051 if b"PNG" in files[path]["file_bytes"][:4] else 0.01
            assert result[0] == "scored"
            assert [expected[result[1]], result[2]] == pytest.approx(
                [max(expected.values())] * 2, abs=tolerance
            )


def test_model_metrics(spark, data_dir, images, labels, stored):
    expected = []
    known_class_paths = [
        path for path, (_, name) in labels.items() if name in stored["class_names"]
    ]
    for split in ("train", "test"):
        paths = [
            path
            for path in known_class_paths
            if path.startswith(split) and path in images
        ]
        scored = [
            (predict_class_probabilities(stored, images[path]), labels[path][1])
            for path in paths
        ]
        is_correct, losses = zip(
            *[(max(p, key=p.get) == name, -np.log(p[name])) for p, name in scored],
            strict=True,
        )
        expected.append((split, len(paths), np.mean(is_correct), np.mean(losses)))
    assert_same_rows(
        queries.image_model_metrics(spark, data_dir), expected, tolerance=0.005
    )


def test_classifier_accuracy_meets_nearest_centroid_baseline(
    spark, data_dir, images, labels
):
    rows = to_pandas(queries.image_classifier_train(spark, data_dir))
    assert sorted(rows.file_path) == sorted(set(labels) & set(images))
    rows["pixels"] = [pixels(images[path]) for path in rows.file_path]
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    centroids = {
        name: np.mean(group.tolist(), axis=0)
        for name, group in train.groupby("class_name").pixels
    }
    baseline = [
        min(
            (np.linalg.norm(centroid - image), name)
            for name, centroid in centroids.items()
        )[1]
        for image in test.pixels
    ]
    assert (test.pred_class == test.class_name).mean() >= (
        test.class_name == baseline
    ).mean() - 0.05


def test_training_from_directory_records_history_and_reuses_saved_model(
    spark, tmp_path
):
    colours = {"Red": (250, 0, 0), "blue": (0, 0, 250)}
    image_files = {
        f"{split}/{name}/{size}.PNG": encode_png(
            np.full((size, 4, 3), colour, np.uint8)
        )
        for split, size in (("train", 2), ("train", 3), ("test", 5))
        for name, colour in colours.items()
    }
    # Synthetic invalid inputs: a text file with an image extension, and two files not directly in a class directory.
    invalid_files = {
        "train/Red/broken.jpg": b"text",
        "train/loose.png": b"text",
        "train/Red/deep/1.png": b"text",
    }
    root = tmp_path / "images"
    model_dir = str(tmp_path / "model")
    for path, data in (image_files | invalid_files).items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(data)

    index = to_pandas(run_image_index(spark, str(root)))
    assert (len(index), set(zip(index.class_name, index.class_index, strict=True))) == (
        7,
        {("Red", 0), ("blue", 1)},
    )
    predictions = collect_tuples(
        run_image_training(spark, str(root), model_dir, epochs=3)
    )
    assert [row[3] for row in predictions] == [row[2] for row in predictions]
    assert_same_rows(
        run_image_training(spark, str(root), model_dir, epochs=1, seed=7),
        predictions,
        tolerance=0,
    )
    history = read_parquet_pandas(model_dir, "history")
    assert history.groupby("metric").size().to_dict() == dict.fromkeys(
        ["loss", "accuracy", "valid_loss", "valid_accuracy"], 3
    )
    assert collect_tuples(
        spark.read.parquet(f"{model_dir}/unreadable").select("file_path")
    ) == [("train/Red/broken.jpg",)]
    scored_df = run_image_scoring(spark, str(root), model_dir).where(
        "status = 'scored'"
    )
    assert_same_rows(
        scored_df.select("file_path", "pred_class"),
        [(row[0], row[3]) for row in predictions],
    )


def make_image_files(split, class_names, count):
    rng = np.random.default_rng(count)
    paths = [
        f"{split}/{name}/{index}.png" for name in class_names for index in range(count)
    ]
    return {
        path: encode_png(rng.integers(0, 256, (4, 4, 3), np.uint8)) for path in paths
    }


def write_image_table(image_files, path):
    columns = {
        "file_path": list(image_files),
        "content_type": ["image/png"] * len(image_files),
        "file_bytes": image_files.values(),
    }
    pq.write_table(pa.table(columns), path)
    return str(path)


def test_directory_and_table_sources_produce_same_index(spark, tmp_path):
    image_files = make_image_files("train", ["_other", "a"], 1) | {
        "test/a/empty.png": b""
    }
    image_files |= dict.fromkeys(
        ["train/a/_DSC1.png", "train/a/.hidden.png"], image_files["train/a/0.png"]
    )
    for path, data in image_files.items():
        (tmp_path / "images" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "images" / path).write_bytes(data)
    table_index = collect_tuples(
        run_image_index(
            spark, write_image_table(image_files, tmp_path / "packed.parquet")
        )
    )
    assert len(table_index) == 5
    assert_same_rows(run_image_index(spark, str(tmp_path / "images")), table_index)


def test_model_is_unaffected_by_test_split(spark, tmp_path):
    def get_train_predictions(name, image_files):
        predictions_df = run_image_training(
            spark,
            write_image_table(image_files, tmp_path / f"{name}.parquet"),
            str(tmp_path / name),
            epochs=2,
        )
        return collect_tuples(predictions_df.where("split = 'train'"))

    train = make_image_files("train", "ab", 100)
    with_test_split = get_train_predictions(
        "with", train | make_image_files("test", ["a", "only here"], 1100)
    )
    assert_same_rows(
        with_test_split, get_train_predictions("without", train), tolerance=0
    )


def test_training_curve_records_every_epoch_when_overfitting_two_images(
    spark, tmp_path
):
    train = make_image_files("train", "ab", 1)
    half_mislabelled = {
        "test/a/0.png": train["train/a/0.png"],
        "test/a/1.png": train["train/b/0.png"],
    }
    write_image_table(train | half_mislabelled, tmp_path / "image_files.parquet")
    curve = (
        to_pandas(queries.image_training_curve(spark, str(tmp_path)))
        .set_index("step")
        .sort_index()
    )
    assert curve.index.tolist() == list(range(1, 31))
    assert (curve.accuracy[30], curve.valid_accuracy[30]) == (1, 0.5)
    assert curve.loss[30] < 0.01 < curve.valid_loss[30]
