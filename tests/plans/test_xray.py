from pathlib import Path

import numpy as np
from pytest import approx

from chartloom.models.convolution import FrozenNetwork, load_convolution_stack
from chartloom.operators import batches
from chartloom.plans import xray
from chartloom.sources.png import decode_png
from tests.support import (
    get_data_folder,
    group_rows,
    read_table,
    collect_rows,
    runs,
    write_table,
)

DECODABLE_FILES = [
    "a b%20.png",
    "colour.dat",
    "copy.PNG",
    "dot.png",
    "interlaced.png",
    "other class.png",
]


def names(rows):
    return sorted(row["file_path"].rpartition("/")[2] for row in rows)


def pair_rows_with_images(run):
    content_by_path = {
        row["file_path"]: row["content"] for row in run.input("xray_files")
    }
    return [(row, decode_png(content_by_path[row["file_path"]])) for row in run.rows]


def resize_and_flatten(image):
    height, width, channels = image.shape
    indices = np.ndindex(3, 24, 24)
    return [
        image[i * height // 24, j * width // 24, c % channels] / 255
        for c, i, j in indices
    ]


@runs(xray.xray_features, "awkward")
def test_features_use_nearest_neighbour_resize_and_report_undecodable_files(run):
    assert names(run.rows) == sorted([*DECODABLE_FILES, "_hidden.png"])
    assert names(run.stored("undecodable_files")) == [
        "alpha.png",
        "cut off.png",
        "empty.png",
        "notes.txt",
    ]
    for row, image in pair_rows_with_images(run):
        assert (row["height"], row["width"], row["pixels"]) == (
            *image.shape[:2],
            resize_and_flatten(image),
        )
        assert row["file_path"].startswith(f"{row['split']}/{row['class_name']}/")


@runs(xray.xray_augmentation, "sf0.01", "awkward")
def test_augmentation_crops_within_bounds_and_adds_noise(run):
    for row, image in pair_rows_with_images(run):
        crop = image[row["crop_top"] :, row["crop_left"] :][
            : row["crop_height"], : row["crop_width"]
        ]
        assert (
            crop.shape[:2] == (row["crop_height"], row["crop_width"])
            and crop.size >= 0.08 * image.size
        )
        assert row["pixels"] == resize_and_flatten(crop)
    assert len(
        group_rows(run.rows, "crop_top", "crop_left", "crop_height", "crop_width")
    ) > 0.9 * len(run.rows)
    noise = np.array([np.subtract(row["noisy"], row["pixels"]) for row in run.rows])
    assert (noise.mean(), noise.std()) == approx(
        (0, 0.1), abs=0.5 / np.sqrt(noise.size)
    )


@runs(xray.xray_pneumonia_model, "sf0.1")
def test_pneumonia_model_exceeds_accuracy_threshold_in_every_split(run):
    reported = {
        row["split"]: row["accuracy"] for row in run.stored("reports/pneumonia")
    }
    for split, rows in group_rows(run.rows, "split").items():
        assert np.mean([row["predicted"] == row["label"] for row in rows]) == approx(
            reported[split]
        )
        assert reported[split] > 0.7


@runs(xray.xray_pneumonia_model, "awkward")
def test_duplicate_images_get_identical_scores(run):
    scores = {row["file_path"]: row["score"] for row in run.rows}
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores.values())
    assert scores["train/NORMAL/copy.PNG"] == scores["test/NORMAL/_hidden.png"]


@runs(xray.xray_transfer_model, "sf0.1")
def test_transfer_model_predicts_pneumonia_from_frozen_features(run):
    reported = {
        row["split"]: row["accuracy"]
        for row in run.stored("reports/pneumonia_transfer")
    }
    for split, rows in group_rows(run.rows, "split").items():
        assert (
            0.7
            < np.mean([row["predicted"] == row["label"] for row in rows])
            == approx(reported[split])
        )
    [weights_path] = Path(run.workspace.root).glob(
        "models/frozen_baseline/*/weights.npz"
    )
    for row, image in pair_rows_with_images(run)[:20]:
        (height, width, channels), idx = image.shape, np.arange(224)
        resized = image[idx * height // 224][:, idx * width // 224][
            ..., np.arange(3) % channels
        ].transpose(2, 0, 1)
        assert row["features"] == approx(
            load_convolution_stack(weights_path.read_bytes())(resized / 255)
        )


def test_transfer_model_accepts_custom_network_and_reports_undecodable_files(
    spark, awkward, tmp_path
):
    (tmp_path / "gain").write_text("2")
    network = FrozenNetwork(
        str(tmp_path / "gain"), lambda gain: lambda image: int(gain) * image[0, :, 0]
    )
    rows = collect_rows(
        xray.xray_transfer_model(
            spark, str(awkward), str(tmp_path), side=5, network=network
        )
    )
    assert len(rows) == 6 and all(
        len(row["features"]) == 5 and 0 <= row["score"] <= 1 for row in rows
    )
    assert "cut off.png" in names(
        collect_rows(spark.read.parquet(str(tmp_path / "undecodable_files" / "v0001")))
    )


def test_compression_supports_more_than_4096_features(spark):
    compressed_df = xray.xray_compression(
        spark, get_data_folder("sf0.01"), size=8, side=48
    ).filter("split = 'train'")
    pixels = (
        xray.xray_features(spark, get_data_folder("sf0.01"), side=48)
        .filter("split = 'train'")
        .toArrow()["pixels"]
    )
    matrix = np.array(pixels.to_pylist())
    expected_mse = (
        np.sum(np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False)[8:] ** 2)
        / matrix.size
    )
    assert compressed_df.selectExpr("avg(mse)").first()[0] == approx(
        expected_mse, rel=0.02
    )


@runs(xray.xray_compression, "sf0.01")
def test_16_dimensional_encoding_outperforms_mean_image_baseline(run):
    pixels = np.array(
        [resize_and_flatten(image) for _, image in pair_rows_with_images(run)]
    )
    decoded = np.array([row["reconstruction"] for row in run.rows])
    assert {len(row["encoding"]) for row in run.rows} == {
        16
    } and 0 <= decoded.min() <= decoded.max() <= 1
    assert [row["mse"] for row in run.rows] == approx(
        np.mean((decoded - pixels) ** 2, axis=1)
    )
    assert [row["mae"] for row in run.rows] == approx(
        np.mean(np.abs(decoded - pixels), axis=1)
    )
    train = np.array([row["split"] == "train" for row in run.rows])
    assert (
        np.mean((decoded - pixels)[~train] ** 2)
        < np.mean((pixels[train].mean(axis=0) - pixels[~train]) ** 2) / 2
    )


@runs(xray.xray_denoising, "sf0.01")
def test_denoising_removes_most_noise_from_holdout_images(run):
    holdout_rows = [row for row in run.rows if row["split"] != "train"]
    assert np.mean([row["noisy_mse"] for row in holdout_rows]) == approx(
        0.1**2, rel=0.05
    )
    assert np.mean([row["denoised_mse"] for row in holdout_rows]) < 0.1**2 / 2


def test_counts_image_files_by_split_and_class_folder(spark, tmp_path):
    root = tmp_path / "scans 100%"
    for path in (
        "train/NORMAL/a b.PNG",
        "train/NORMAL/notes.txt",
        "te st/k=1/x.png",
        "stray.png",
        "a/b/c/deep.png",
    ):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(b"123")
    counts = sorted(map(tuple, xray.count_image_files(spark, f"{root}/").collect()))
    assert counts == [("te st", "k=1", 1, 1, 3), ("train", "NORMAL", 2, 1, 6)]


def test_denoising_processes_large_partition_in_small_batches(
    spark, tmp_path, monkeypatch
):
    def slice_with_size_check(input_batches, rows, original_slices=batches.slices):
        for batch in input_batches:
            if batch.nbytes > 20e6:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_slices([batch], rows)

    files = read_table(get_data_folder("sf0.01"), "xray_files")
    copies = [
        {**file, "file_path": f"{file['file_path']}{i}"}
        for file in files
        for i in range(30)
    ]
    write_table(tmp_path, "xray_files", copies)
    monkeypatch.setattr(batches, "slices", slice_with_size_check)
    monkeypatch.setattr(xray.images, "spread", lambda df: df.coalesce(1))
    errors = xray.xray_denoising(spark.newSession(), str(tmp_path), side=14).toArrow()
    assert errors.num_rows > 2_800 and np.mean(errors["denoised_mse"]) < np.mean(
        errors["noisy_mse"]
    )
