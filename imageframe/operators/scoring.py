"""Model scoring over image bytes.

:func:`score_images` decodes each image once and feeds every model its own
preprocessing, batch by batch, in a single ``mapInArrow`` pass; weights are
broadcast once per executor.  Predictions sit side by side, with no voting.

A linear head over channel means needs no Python at all once the means are
known: :func:`linear_logits` writes it as a Spark expression, so scoring it
stays in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructField, StructType

from imageframe.functions import codec, nets, pixels
from imageframe.operators.jpeg import readable_image
from imageframe.session import ship_package, spread


@dataclass(frozen=True)
class ModelSpec:
    """A model to score: its family, tensors, preprocessing recipe and input side."""

    name: str
    kind: str  # "cnn", "resnet" or "linear"
    weights: dict
    recipe: str = "archive_cnn"
    input_size: int = 8


def argmax_first(values: Column) -> Column:
    """0-based index of the largest element, the first one on a tie."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def linear_logits(weights: dict, features: Sequence[Column]) -> Column:
    """``fc.weight @ features + fc.bias`` as an array<double> expression."""
    w = np.asarray(weights["fc.weight"], np.float64)
    b = np.asarray(weights["fc.bias"], np.float64)
    rows = []
    for k in range(w.shape[0]):
        acc = F.lit(float(b[k]))
        for j, col in enumerate(features):
            acc = acc + F.lit(float(w[k, j])) * col
        rows.append(acc)
    return F.array(*rows)


def cross_entropy(logits: Column, label: Column) -> Column:
    """Per-row log-sum-exp minus the label's logit, stable for large logits."""
    top = F.array_max(logits)
    lse = top + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))
    return lse - F.element_at(logits, label.cast("int") + 1)


def _model_input(rgb: np.ndarray, spec: ModelSpec) -> np.ndarray:
    return pixels.run_recipe(rgb, spec.recipe, size=spec.input_size)


def _forward(spec: ModelSpec, weights: dict, batch: np.ndarray) -> np.ndarray:
    if spec.kind == "cnn":
        return nets.cnn_forward(weights, batch)
    if spec.kind == "resnet":
        return nets.linear_logits(weights, nets.resnet_features(weights, batch))
    means = batch.mean(axis=(2, 3), dtype=np.float64)
    return nets.linear_logits({k: v.astype(np.float64) for k, v in weights.items()}, means)


def score_images(
    df: DataFrame,
    models: Sequence[ModelSpec],
    keep: Sequence[str] = ("file_id",),
    content: str = "content",
    batch_size: int = 8,
    with_logits: bool = True,
    keep_partitioning: bool = False,
    keep_undecodable: bool = False,
) -> DataFrame:
    """Decode once, score every model, and drop rows that do not decode.

    Adds ``<name>_logits`` (array<float>, when ``with_logits``) and
    ``<name>_pred`` per model.  Results do not depend on ``batch_size`` or
    on partitioning: every row is scored independently.  With
    ``keep_partitioning`` the caller's partitions are scored as they are
    (batches then form within them); otherwise a small input is spread over
    all cores first.  With ``keep_undecodable`` rows that do not decode are
    kept with null predictions, so one pass serves both results and rejects.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    spark = df.sparkSession
    specs = [ModelSpec(m.name, m.kind, {}, m.recipe, m.input_size) for m in models]
    shipped = spark.sparkContext.broadcast({m.name: m.weights for m in models})
    keep = list(keep)
    outputs = []
    for m in specs:
        if with_logits:
            outputs.append(StructField(f"{m.name}_logits", ArrayType(FloatType(), False), True))
        outputs.append(StructField(f"{m.name}_pred", IntegerType(), True))
    out_struct = StructType([df.schema[c] for c in keep] + outputs)
    arrow_schema = to_arrow_schema(out_struct)

    def run(batches: Iterable[pa.RecordBatch]):
        weights = shipped.value
        for batch in batches:
            contents = batch.column("_image_bytes").to_pylist()
            rows, rejected = [], []
            inputs = {m.name: [] for m in specs}
            logits = {m.name: [np.zeros((0, 2))] for m in specs}

            def score_waiting():
                # Tensors are held for one batch of images only.
                for m in specs:
                    logits[m.name].append(_forward(m, weights[m.name], np.stack(inputs[m.name])))
                    inputs[m.name].clear()

            for i, data in enumerate(contents):
                decoded = codec.decode(data)
                if decoded is None:
                    if keep_undecodable:
                        rejected.append(i)
                    continue
                rgb = codec.to_rgb(decoded)
                made = {}
                for m in specs:
                    key = (m.recipe, m.input_size)
                    if key not in made:
                        made[key] = _model_input(rgb, m)
                    inputs[m.name].append(made[key])
                rows.append(i)
                if len(rows) % batch_size == 0:
                    score_waiting()
            if len(rows) % batch_size:
                score_waiting()
            passed = batch.select(keep).take(pa.array(rows + rejected, pa.int64()))
            columns = [passed.column(j) for j in range(len(keep))]
            pad = [None] * len(rejected)
            for m in specs:
                found = np.concatenate(logits[m.name])
                if with_logits:
                    typ = arrow_schema.field(f"{m.name}_logits").type
                    columns.append(pa.array([list(map(float, r)) for r in found.astype(np.float32)] + pad, type=typ))
                columns.append(pa.array(nets.predict(found).tolist() + pad, type=pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    ship_package(spark)
    source = df.select(*dict.fromkeys(keep + [content]))
    if not keep_partitioning:
        source = spread(source)
    return source.select(*keep, readable_image(spark, content).alias("_image_bytes")).mapInArrow(run, out_struct)
