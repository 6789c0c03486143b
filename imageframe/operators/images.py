"""Image operators: decode bytes in a column and derive per-image values.

Design: decoding and every pixel kernel run in one ``mapInArrow`` pass per
query, and only small derived values (sizes, sums, logits, features) leave
the Python worker.  Pixels never cross a shuffle, so joins and duplicate
removal downstream move a few bytes per image rather than the image.

Repeated deliveries of the same file usually sit close together in a
listing; a small per-task cache keyed by the row key skips decoding them
again without any shuffle.
"""

from __future__ import annotations

from collections import OrderedDict
from typing import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from imageframe.functions import codec
from imageframe.session import ship_package, spread
from imageframe.functions.codec import to_rgb
from imageframe.operators.jpeg import readable_image

_CACHE_ENTRIES = 4096
# Column in which the bytes to decode reach the Python tasks.
_IMAGE = "_image_bytes"

# fn(pixels or None, args) -> tuple of output values, or None to drop the row.
ImageFn = Callable[[np.ndarray | None, dict], tuple | None]


def map_images(
    df: DataFrame,
    fn: ImageFn,
    outputs: Sequence[StructField],
    content: str = "content",
    keep: Sequence[str] = (),
    args: Sequence[str] = (),
    cache_key: str | None = None,
) -> DataFrame:
    """Decode ``content`` row by row inside Arrow batches and append ``outputs``.

    ``keep`` columns pass through unchanged, ``args`` columns are handed to
    ``fn`` as a dict, and ``fn`` sees ``None`` for bytes that do not decode.
    Returning ``None`` from ``fn`` drops the row.
    """
    keep = list(keep)
    args = list(args)
    out_struct = StructType([df.schema[c] for c in keep] + list(outputs))
    arrow_schema = to_arrow_schema(out_struct)
    out_types = [arrow_schema.field(f.name).type for f in outputs]
    n_keep = len(keep)
    inputs = list(dict.fromkeys(keep + args + [content] + ([cache_key] if cache_key else [])))

    def run(batches: Iterable[pa.RecordBatch]):
        cache: OrderedDict = OrderedDict()
        for batch in batches:
            contents = batch.column(_IMAGE)
            arg_values = {a: batch.column(a).to_pylist() for a in args}
            keys = batch.column(cache_key).to_pylist() if cache_key else None
            taken, values = [], []
            for i, data in enumerate(contents):
                row_args = {a: arg_values[a][i] for a in args}
                key = (keys[i], *(_hashable(v) for v in row_args.values())) if keys is not None else None
                if key is not None and key in cache:
                    result = cache[key]
                    cache.move_to_end(key)
                else:
                    result = fn(codec.decode(data.as_py()), row_args)
                    if key is not None:
                        cache[key] = result
                        if len(cache) > _CACHE_ENTRIES:
                            cache.popitem(last=False)
                if result is not None:
                    taken.append(i)
                    values.append(result)
            if not taken and batch.num_rows:
                continue
            passed = batch.select(keep).take(pa.array(taken, pa.int64())) if n_keep else None
            columns = [passed.column(j) for j in range(n_keep)] if n_keep else []
            for j, typ in enumerate(out_types):
                columns.append(pa.array([v[j] for v in values], type=typ))
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    ship_package(df.sparkSession)
    passed_on = [c for c in inputs if c != content or c in keep + args]
    source = spread(df.select(*inputs)).select(*passed_on, readable_image(df.sparkSession, content).alias(_IMAGE))
    return source.mapInArrow(run, out_struct)


def _content_key(keep) -> str | None:
    """The column that identifies a row's bytes, when there is one.

    Listing rows sharing a ``file_id`` are identical copies, so their
    results can be reused; other keys (an archive id) do not identify bytes.
    """
    return "file_id" if "file_id" in keep else None


def _hashable(value):
    return tuple(value) if isinstance(value, list) else value


# ------------------------------------------------------------------ decode

DECODE_FIELDS = [
    StructField("ok", BooleanType(), False),
    StructField("height", IntegerType(), True),
    StructField("width", IntegerType(), True),
    StructField("channels", IntegerType(), True),
    StructField("r_sum", LongType(), True),
    StructField("g_sum", LongType(), True),
    StructField("b_sum", LongType(), True),
]


def _decode_summary(pixels, _args):
    if pixels is None:
        return (False, None, None, None, None, None, None)
    rgb = to_rgb(pixels)
    sums = rgb.reshape(-1, 3).sum(axis=0, dtype=np.int64)
    h, w, c = pixels.shape
    return (True, h, w, c, int(sums[0]), int(sums[1]), int(sums[2]))


def decode_summary(df: DataFrame, keep: Sequence[str] = ("file_id",), content: str = "content") -> DataFrame:
    """Decode every row: ok flag, stored size and channel count, RGB channel sums.

    Bytes that are not a complete image give ``ok = false`` and nulls.  Sums
    are taken after making the image RGB (grey replicated, alpha dropped).
    """
    return map_images(df, _decode_summary, DECODE_FIELDS, content=content, keep=keep, cache_key=_content_key(keep))


def decodable_rows(df: DataFrame, content: str = "content") -> DataFrame:
    """Rows of ``df`` whose bytes decode as a complete image, columns unchanged."""
    cols = [c for c in df.columns]

    def keep_if_ok(pixels, _args):
        return () if pixels is not None else None

    return map_images(df, keep_if_ok, [], content=content, keep=cols)


def features_of(
    df: DataFrame,
    fn: Callable[[np.ndarray, dict], tuple],
    outputs: Sequence[StructField],
    keep: Sequence[str] = ("file_id",),
    args: Sequence[str] = (),
    content: str = "content",
) -> DataFrame:
    """Apply ``fn`` to the RGB pixels of every decodable row; others are dropped."""

    def apply(pixels, row_args):
        if pixels is None:
            return None
        return fn(to_rgb(pixels), row_args)

    return map_images(df, apply, outputs, content=content, keep=keep, args=args, cache_key=_content_key(keep))


# Common output field helpers.
def double(name: str) -> StructField:
    return StructField(name, DoubleType(), True)


def long(name: str) -> StructField:
    return StructField(name, LongType(), True)


def integer(name: str) -> StructField:
    return StructField(name, IntegerType(), True)


def floats(name: str) -> StructField:
    return StructField(name, ArrayType(FloatType(), False), True)


def doubles(name: str) -> StructField:
    return StructField(name, ArrayType(DoubleType(), False), True)


def channel_means(df: DataFrame, keep: Sequence[str] = ("file_id",), content: str = "content") -> DataFrame:
    """Pixel count and mean of each RGB channel for every decodable row."""

    def means(rgb, _args):
        m = rgb.reshape(-1, 3).mean(axis=0, dtype=np.float64)
        return (int(rgb.shape[0] * rgb.shape[1]), float(m[0]), float(m[1]), float(m[2]))

    return features_of(df, means, [long("pixels"), double("r_mean"), double("g_mean"), double("b_mean")],
                       keep=keep, content=content)


def sniff_format(content="content"):
    """Format name by leading bytes, as a JVM-side expression."""
    c = F.col(content) if isinstance(content, str) else content
    head = F.hex(F.substring(c, 1, 8))
    return (
        F.when(F.length(c) == 0, F.lit("empty"))
        .when(head.startswith("89504E470D0A1A0A"), F.lit("png"))
        .when(head.startswith("FFD8FF"), F.lit("jpeg"))
        .when(head.startswith("424D"), F.lit("bmp"))
        .when(head.startswith("47494638"), F.lit("gif"))
        .when(head.startswith("00051607"), F.lit("appledouble"))
        .otherwise(F.lit("other"))
    )
