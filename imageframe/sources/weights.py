"""Stored model tensors: validation, loading, saving and shipping to executors.

Weights live in a table of ``(model, version, name, shape, values)`` rows.
A model is small next to the data it scores, so a validated version is
collected once on the driver and broadcast; its size is bounded by the
architecture, not by the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions.nets import ARCHITECTURES, cnn_architecture
from imageframe.session import read_table


def architecture_table(spark: SparkSession) -> DataFrame:
    """Expected ``(model, name, shape)`` of every known model family."""
    rows = [(m, n, list(s)) for m, arch in ARCHITECTURES.items() for n, s in arch.items()]
    return spark.createDataFrame(rows, "model string, name string, expected_shape array<int>")


#: A large tensor is stored in rows of this many values.
BLOCK = 1 << 18


def _tensor_sizes(weights: DataFrame) -> DataFrame:
    """One row per stored tensor, with its number of values."""
    if "start" not in weights.columns:
        return weights.withColumn("n_values", F.size("values")).drop("values")
    keys = [c for c in weights.columns if c not in ("start", "values")]
    return weights.groupBy(*keys).agg(F.sum(F.size("values")).alias("n_values"))


def validate(weights: DataFrame) -> DataFrame:
    """Per (model, version): tensors, bad tensors, missing and extra names, valid flag.

    A tensor is bad when its value count differs from the product of its
    shape or its shape differs from the architecture's.  Names compare
    case-sensitively.
    """
    spark = weights.sparkSession
    arch = architecture_table(spark)
    versions = weights.select("model", "version").distinct()
    expected = versions.join(arch, "model")
    product = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, x: acc * x)
    stored = _tensor_sizes(weights).withColumn("n_shape", product)
    joined = stored.join(expected, ["model", "version", "name"], "full_outer")
    is_stored = F.col("shape").isNotNull()
    is_expected = F.col("expected_shape").isNotNull()
    bad = is_stored & is_expected & ((F.col("n_values") != F.col("n_shape")) | (F.col("shape") != F.col("expected_shape")))
    bad_unknown = is_stored & ~is_expected & (F.col("n_values") != F.col("n_shape"))
    report = joined.groupBy("model", "version").agg(
        F.sum(is_stored.cast("int")).alias("tensors"),
        F.sum((bad | bad_unknown).cast("int")).alias("bad_tensors"),
        F.sum((~is_stored & is_expected).cast("int")).alias("missing"),
        F.sum((is_stored & ~is_expected).cast("int")).alias("extra"),
    )
    return report.select(
        "model",
        "version",
        F.col("tensors").cast("int").alias("tensors"),
        F.col("bad_tensors").cast("int").alias("bad_tensors"),
        F.col("missing").cast("int").alias("missing"),
        F.col("extra").cast("int").alias("extra"),
        ((F.col("bad_tensors") == 0) & (F.col("missing") == 0) & (F.col("extra") == 0)).alias("valid"),
    )


class InvalidWeights(ValueError):
    """A stored model version does not match its architecture."""


def _version_problems(model: str, tensors: list) -> tuple[int, int, int]:
    """(bad, missing, extra) tensors of one stored version, by the rules of :func:`validate`."""
    side = max((t["input_size"] or 0) for t in tensors)
    arch = cnn_architecture(side) if model == "cnn" and side else ARCHITECTURES.get(model, {})
    names = {t["name"] for t in tensors}
    bad = 0
    for t in tensors:
        product = int(np.prod(t["shape"])) if len(t["shape"]) else 1
        expected = arch.get(t["name"])
        if t["n_values"] != product or (expected is not None and tuple(t["shape"]) != tuple(expected)):
            bad += 1
    return bad, len(set(arch) - names), len(names - set(arch))


def load_model(weights: DataFrame, model: str, version: int | None = None) -> dict:
    """Validated tensors of one model version (the newest valid one when None), with its metadata.

    The versions are checked by the rules of :func:`validate`, from names and
    sizes alone; only the values of the chosen one are collected.  Returns
    ``{"tensors", "version", "input_size", "recipe"}``.
    """
    own = weights.where(F.col("model") == model)
    by_version: dict[int, list] = {}
    for r in _tensor_sizes(own).select("version", "name", "shape", "n_values", "input_size", "recipe").collect():
        by_version.setdefault(r["version"], []).append(r)
    if version is None:
        valid = [v for v, ts in by_version.items() if _version_problems(model, ts) == (0, 0, 0)]
        if not valid:
            raise InvalidWeights(f"model {model!r} has no valid version")
        version = max(valid)
    if version not in by_version:
        raise InvalidWeights(f"model {model!r} has no version {version}")
    bad, missing, extra = _version_problems(model, by_version[version])
    if (bad, missing, extra) != (0, 0, 0):
        raise InvalidWeights(
            f"model {model!r} version {version} is invalid: {bad} bad, {missing} missing, {extra} extra tensors"
        )
    start = F.col("start") if "start" in weights.columns else F.lit(0)
    rows = own.where(F.col("version") == version).select("name", start.alias("start"), "values").toArrow()
    parts: dict[str, list] = {}
    for name, at, values in zip(rows["name"].to_pylist(), rows["start"].to_pylist(), rows["values"]):
        parts.setdefault(name, []).append((at, values.values.to_numpy()))
    chosen = by_version[version]
    return {
        "tensors": {r["name"]: np.concatenate([v for _, v in sorted(parts[r["name"]], key=lambda part: part[0])]).astype(np.float32).reshape(r["shape"]) for r in chosen},
        "version": version,
        "input_size": max((r["input_size"] or 0) for r in chosen) or None,
        "recipe": chosen[0]["recipe"],
    }


def load(weights: DataFrame, model: str, version: int | None = None) -> dict[str, np.ndarray]:
    """Validated tensors of one model version as float32 arrays; newest valid version when None."""
    return load_model(weights, model, version)["tensors"]


def load_table(spark: SparkSession, data_dir: str, model: str, version: int | None = None) -> dict[str, np.ndarray]:
    return load(read_table(spark, data_dir, "model_weights"), model, version)


def save(spark: SparkSession, path: str, model: str, version: int, tensors: dict[str, np.ndarray],
         input_size: int | None = None, recipe: str | None = None) -> None:
    """Append one model version to a weights table at ``path``, from which :func:`load_model` reads it back.

    ``input_size`` and ``recipe`` say which inputs the model expects.
    """
    columns = {c: [] for c in ("name", "shape", "start", "values")}
    for name, t in tensors.items():
        flat = np.asarray(t, np.float32).ravel()
        for start in range(0, max(flat.size, 1), BLOCK):
            for column, value in zip(columns.values(), (name, list(t.shape), start, flat[start : start + BLOCK])):
                column.append(value)
    n = len(columns["name"])
    table = pa.table({
        "model": [model] * n, "version": pa.array([version] * n, pa.int32()), "name": columns["name"], "shape": pa.array(columns["shape"], pa.list_(pa.int32())),
        "start": columns["start"], "values": pa.array(columns["values"], pa.list_(pa.float32())), "input_size": pa.array([input_size] * n, pa.int32()),
        "recipe": pa.array([recipe] * n, pa.string())})
    spark.createDataFrame(table).write.mode("append").parquet(path)


def broadcast(spark: SparkSession, tensors: dict[str, np.ndarray]):
    """Ship tensors to every executor once; tasks read ``.value``."""
    return spark.sparkContext.broadcast(tensors)
