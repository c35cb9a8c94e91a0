"""Chest X-ray file inventory, feature extraction, augmentation, pneumonia classification and compression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.numeric import predict_label
from chartloom.functions.signals import standardize
from chartloom.functions.vectors import absolute_distance, squared_distance
from chartloom.models.convolution import (
    FrozenNetwork,
    embed_images,
    untrained_convolution_weights,
)
from chartloom.models.linear import PrincipalAxes, fit_principal_axes
from chartloom.operators.images import (
    CROP_COLUMNS,
    IMAGE_SIDE,
    add_noise,
    decode_images,
    extract_image_features,
    scale_pixels,
)
from chartloom.operators.sampling import DEFAULT_SEED, TRAIN
from chartloom.operators.shaping import spread
from chartloom.plans.experiments import filter_split, run_experiment, save_network
from chartloom.sources.image_folders import scan_image_folder, with_split_and_class
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_parquet
from chartloom.sources.workspace import Workspace

HEALTHY, PNEUMONIA = "NORMAL", "PNEUMONIA"
PIXELS_PER_CHANNEL = IMAGE_SIDE * IMAGE_SIDE
TRANSFER_SIDE = 224


def _read_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(with_split_and_class(scan_parquet(spark, data_dir, "xray_files")))


def _filter_decoded_images(images: DataFrame) -> DataFrame:
    return images.filter(F.col("error").isNull())


def _label_images(files: DataFrame) -> DataFrame:
    label = (F.col("class_name") == PNEUMONIA).cast("int")
    return files.filter(F.col("class_name").isin(HEALTHY, PNEUMONIA)).withColumn(
        "label", label
    )


def _standardize_or_zero(values: Column | str) -> Column:
    return F.transform(standardize(values), lambda value: F.coalesce(value, F.lit(0.0)))


def count_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, ``.png`` files and bytes per split and class in an image directory, without opening any file."""
    return (
        scan_image_folder(spark, data_dir)
        .groupBy("split", "class_name")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("file_path").rlike(r"(?i)\.png\z")).alias("n_images"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def xray_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: int = IMAGE_SIDE,
) -> DataFrame:
    """Decode each image into three ``side`` by ``side`` channels and record failures in ``undecodable_files``."""
    images = scale_pixels(
        snapshot(decode_images(_read_image_files(spark, data_dir), side))
    )
    Workspace(spark, out_dir).write(
        "undecodable_files", images.select("file_path", "error").dropna()
    )
    return _filter_decoded_images(images).select(
        "file_path", "split", "class_name", "height", "width", "pixels"
    )


def xray_augmentation(
    spark: SparkSession,
    data_dir: str,
    noise: float = 0.1,
    seed: int = DEFAULT_SEED,
    side: int = IMAGE_SIDE,
) -> DataFrame:
    """Return a random crop of each image, with and without Gaussian noise. Deterministic for a given ``seed``."""
    cropped = _filter_decoded_images(
        extract_image_features(_read_image_files(spark, data_dir), side, crop_seed=seed)
    )
    return add_noise(
        cropped.select("file_path", *CROP_COLUMNS, "pixels"),
        "file_path",
        "pixels",
        "noisy",
        noise,
        seed,
    )


def xray_pneumonia_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a pneumonia classifier on the ``train`` split, then score and evaluate it on every split.

    Each image is first converted to greyscale and standardized to remove differences in exposure and contrast.
    """
    images = _filter_decoded_images(
        extract_image_features(_label_images(_read_image_files(spark, data_dir)))
    )
    pixels = F.col("pixels")
    greyscale = F.transform(
        F.slice(pixels, 1, PIXELS_PER_CHANNEL),
        lambda red, i: red
        + pixels[i + PIXELS_PER_CHANNEL]
        + pixels[i + 2 * PIXELS_PER_CHANNEL],
    )
    samples = snapshot(
        images.select(
            "file_path",
            "split",
            "label",
            _standardize_or_zero(greyscale).alias("features"),
        )
    )
    scores = run_experiment(
        Workspace(spark, out_dir),
        "pneumonia",
        samples,
        width=PIXELS_PER_CHANNEL,
        penalty=10.0,
    )
    return scores.withColumn("predicted", predict_label("score"))


def xray_transfer_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: int = TRANSFER_SIDE,
    network: FrozenNetwork | str | None = None,
) -> DataFrame:
    """Extract image ``features`` with a frozen network, then train and evaluate a pneumonia classifier on them.

    ``network`` may be a file path for ``load_convolution_stack``. If omitted, the untrained baseline is saved to the
    workspace and used. Only the classifier is trained. Failed files are recorded in ``undecodable_files``.
    """
    workspace = Workspace(spark, out_dir)
    if not isinstance(network, FrozenNetwork):
        network = FrozenNetwork(
            network
            or save_network(
                workspace, "frozen_baseline", untrained_convolution_weights()
            )
        )
    embeddings = snapshot(
        embed_images(_label_images(_read_image_files(spark, data_dir)), network, side)
    )
    workspace.write(
        "undecodable_files", embeddings.select("file_path", "error").dropna()
    )

    images = _filter_decoded_images(embeddings).select(
        "file_path", "split", "label", F.col("features").alias("embedding")
    )
    [embedding_dim] = images.select(F.size("embedding")).first() or [1]
    samples = images.withColumn("features", _standardize_or_zero("embedding"))
    scores = run_experiment(
        workspace, "pneumonia_transfer", samples, width=embedding_dim, penalty=10.0
    )
    return scores.withColumnRenamed("embedding", "features").withColumn(
        "predicted", predict_label("score")
    )


def _load_images_and_fit_pca(
    spark: SparkSession, data_dir: str, size: int, side: int
) -> tuple[DataFrame, PrincipalAxes]:
    unscaled_images = snapshot(
        _filter_decoded_images(
            decode_images(_read_image_files(spark, data_dir), side)
        ).select("file_path", "split", "pixels")
    )
    images = scale_pixels(unscaled_images)
    return images, fit_principal_axes(
        filter_split(images, TRAIN), "pixels", 3 * side * side, size
    )


def xray_compression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 16,
    side: int = IMAGE_SIDE,
) -> DataFrame:
    """Fit PCA on the training images, compress each image to ``size`` components and report reconstruction error."""
    workspace = Workspace(spark, out_dir)
    images, pca = _load_images_and_fit_pca(spark, data_dir, size, side)
    save_network(workspace, "xray_codec", {"mean": pca.mean, "axes": pca.axes})
    error_metrics = {
        "mse": squared_distance("reconstruction", "pixels") / F.size("pixels"),
        "mae": absolute_distance("reconstruction", "pixels") / F.size("pixels"),
    }
    compressed = snapshot(
        pca.compress(images, "pixels", 0.0, 1.0)
        .withColumns(error_metrics)
        .drop("pixels")
    )
    workspace.report(
        "xray_compression",
        compressed.groupBy("split").agg(
            *(F.avg(name).alias(name) for name in error_metrics)
        ),
    )
    return compressed


def xray_denoising(
    spark: SparkSession,
    data_dir: str,
    size: int = 16,
    noise: float = 0.1,
    seed: int = DEFAULT_SEED,
    side: int = IMAGE_SIDE,
) -> DataFrame:
    """Add noise to each image and measure how well PCA reconstruction removes it.

    ``noisy_mse`` and ``denoised_mse`` are the mean squared errors against the clean image before and after denoising.
    """
    images, pca = _load_images_and_fit_pca(spark, data_dir, size, side)
    denoised = pca.compress(
        add_noise(images, "file_path", "pixels", "noisy", noise, seed),
        "noisy",
        0.0,
        1.0,
    )
    return denoised.select(
        "file_path",
        "split",
        (squared_distance("noisy", "pixels") / F.size("pixels")).alias("noisy_mse"),
        (squared_distance("reconstruction", "pixels") / F.size("pixels")).alias(
            "denoised_mse"
        ),
    )
