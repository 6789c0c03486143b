"""Per-image pixel kernels used inside Arrow-batched tasks.

Every function takes and returns NumPy arrays for one image; the Spark
operators in :mod:`imageframe.operators.images` apply them batch by batch.
Images are ``H x W x 3`` ``uint8`` RGB unless stated otherwise.
"""

from __future__ import annotations

import math

import numpy as np

# ImageNet channel statistics (R, G, B) used to standardise model input.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)


def _round8(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values + 0.5), 0, 255).astype(np.uint8)


def _linear_taps(n_in: int, n_out: int):
    scale = n_in / n_out
    src = np.clip((np.arange(n_out) + 0.5) * scale - 0.5, 0, n_in - 1)
    low = np.floor(src).astype(np.intp)
    high = np.minimum(low + 1, n_in - 1)
    return low, high, src - low


def resize_bilinear(rgb: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear stretch with half-pixel centres and no prefilter.

    Output pixel (y, x) samples source coordinate ((y+0.5)*H/h - 0.5,
    (x+0.5)*W/w - 0.5), clamped to the image, from its four neighbours.
    """
    img = rgb.astype(np.float64)
    y0, y1, fy = _linear_taps(img.shape[0], height)
    rows = img[y0] * (1 - fy)[:, None, None] + img[y1] * fy[:, None, None]
    x0, x1, fx = _linear_taps(img.shape[1], width)
    out = rows[:, x0] * (1 - fx)[None, :, None] + rows[:, x1] * fx[None, :, None]
    return _round8(out)


def _triangle_weights(n_in: int, n_out: int) -> np.ndarray:
    scale = n_in / n_out
    radius = max(scale, 1.0)
    centres = (np.arange(n_out) + 0.5) * scale
    src = np.arange(n_in) + 0.5
    weights = np.maximum(0.0, 1.0 - np.abs(src[None, :] - centres[:, None]) / radius)
    return weights / weights.sum(axis=1, keepdims=True)


def resize_antialias(rgb: np.ndarray, height: int, width: int) -> np.ndarray:
    """Stretch with a triangle filter whose radius widens by the shrink factor.

    Each output pixel is the normalised tent-weighted mean of the source
    pixels around its half-pixel centre, separably in height and width, so
    every source pixel contributes when shrinking.
    """
    img = rgb.astype(np.float64)
    wy = _triangle_weights(img.shape[0], height)
    wx = _triangle_weights(img.shape[1], width)
    h, w, c = img.shape
    rows = (wy @ img.reshape(h, w * c)).reshape(height, w, c)
    out = np.matmul(wx, rows)
    return _round8(out)


def _stretch(rows: np.ndarray, n_out: int) -> np.ndarray:
    """Resize the last axis of ``rows``, a block of outputs at a time from the inputs below their tents."""
    weights = _triangle_weights(rows.shape[1], n_out).astype(rows.dtype)
    out = np.empty((len(rows), n_out), rows.dtype)
    for start in range(0, n_out, 64):
        part = weights[start : start + 64]
        used = np.flatnonzero(part.any(axis=0))
        near = slice(used[0], used[-1] + 1)
        out[:, start : start + 64] = rows[:, near] @ part[:, near].T
    return out


def resize_for_training(rgb: np.ndarray, height: int, width: int) -> np.ndarray:
    """:func:`resize_antialias` in single precision, several times faster.

    A value almost halfway between two levels may round the other way, which
    doesn't matter to images that are changed at random anyway.
    """
    h, w, c = rgb.shape
    planes = np.ascontiguousarray(rgb.transpose(2, 0, 1), np.float32).reshape(c * h, w)
    wide = _stretch(planes, width).reshape(c, h, width)
    tall = _stretch(np.ascontiguousarray(wide.transpose(0, 2, 1)).reshape(c * width, h), height)
    return _round8(tall).reshape(c, width, height).transpose(2, 1, 0)


def shorter_side_size(height: int, width: int, size: int = 256) -> tuple[int, int]:
    """Output size that keeps the aspect ratio with the shorter side = size."""
    if height <= width:
        return size, (size * width) // height
    return (size * height) // width, size


def to_tensor(rgb: np.ndarray) -> np.ndarray:
    """uint8 H x W x 3 -> float32 3 x H x W scaled to [0, 1]."""
    return (rgb.astype(np.float32) / np.float32(255.0)).transpose(2, 0, 1)


def normalize(tensor: np.ndarray, mean=IMAGENET_MEAN, std=IMAGENET_STD) -> np.ndarray:
    """Per-channel (x - mean) / std on a 3 x H x W tensor, not clipped."""
    m = np.asarray(mean, np.float32)[:, None, None]
    s = np.asarray(std, np.float32)[:, None, None]
    return (tensor - m) / s


def flip_left_right(rgb: np.ndarray) -> np.ndarray:
    return rgb[:, ::-1]


# ------------------------------------------------------------ random draws


def row_rng(seed: int, epoch: int, key: int, stream: int) -> np.random.Generator:
    """Generator determined only by (seed, epoch, row key, purpose).

    The draws for a row therefore do not depend on partitioning, ordering
    or task retries.
    """
    mask = (1 << 64) - 1
    return np.random.Generator(np.random.PCG64(np.random.SeedSequence([seed & mask, epoch & mask, key & mask, stream])))


FLIP_STREAM, CROP_STREAM, JITTER_STREAM = 1, 2, 3


def draw_flip(seed: int, epoch: int, key: int, p: float = 0.5) -> bool:
    return bool(row_rng(seed, epoch, key, FLIP_STREAM).random() < p)


def draw_crop_box(height, width, seed, epoch, key, scale=(0.8, 1.0), ratio=(3 / 4, 4 / 3), tries=10):
    """Random resized crop box (top, left, box_h, box_w) and whether it fell back.

    Up to ``tries`` attempts draw an area share in ``scale`` and a
    log-uniform aspect ratio; the first box that fits, with an area in
    ``scale`` after rounding too, is kept, otherwise a centre crop with the aspect ratio clamped to ``ratio``.
    """
    rng = row_rng(seed, epoch, key, CROP_STREAM)
    area = height * width
    log_lo, log_hi = math.log(ratio[0]), math.log(ratio[1])
    for _ in range(tries):
        target = area * rng.uniform(scale[0], scale[1])
        aspect = math.exp(rng.uniform(log_lo, log_hi))
        w = int(round(math.sqrt(target * aspect)))
        h = int(round(math.sqrt(target / aspect)))
        if 0 < w <= width and 0 < h <= height and scale[0] * area <= w * h <= scale[1] * area:
            top = int(rng.integers(0, height - h + 1))
            left = int(rng.integers(0, width - w + 1))
            return top, left, h, w, False
    in_ratio = width / height
    if in_ratio < ratio[0]:
        w, h = width, int(round(width / ratio[0]))
    elif in_ratio > ratio[1]:
        h, w = height, int(round(height * ratio[1]))
    else:
        w, h = width, height
    return (height - h) // 2, (width - w) // 2, h, w, True


JITTER_OPS = ("brightness", "contrast", "saturation", "hue")


def draw_jitter(seed, epoch, key, brightness=0.2, contrast=0.2, saturation=0.2, hue=0.1):
    """Colour-jitter factors, hue shift and the order the four steps run in."""
    rng = row_rng(seed, epoch, key, JITTER_STREAM)
    order = [JITTER_OPS[i] for i in rng.permutation(4)]
    b = float(rng.uniform(1 - brightness, 1 + brightness))
    c = float(rng.uniform(1 - contrast, 1 + contrast))
    s = float(rng.uniform(1 - saturation, 1 + saturation))
    h = float(rng.uniform(-hue, hue))
    return {"brightness": b, "contrast": c, "saturation": s, "hue": h, "apply_order": order}


def _grey(planes: np.ndarray) -> np.ndarray:
    return planes[0] * 0.299 + planes[1] * 0.587 + planes[2] * 0.114


def _turn_hue(planes: np.ndarray, shift: float) -> np.ndarray:
    """Turn the hue of each pixel by ``shift`` of the colour circle; lightest and darkest channel values stay."""
    r, g, b = planes
    top = np.maximum(np.maximum(r, g), b)
    delta = top - np.minimum(np.minimum(r, g), b)
    safe = np.where(delta > 0, delta, 1)
    # Sixths of the circle, counted from red.
    hue = np.where(top == r, (g - b) / safe, np.where(top == g, 2.0 + (b - r) / safe, 4.0 + (r - g) / safe))
    hue += 6 * shift
    out = np.empty_like(planes)
    for channel, offset in enumerate((5.0, 3.0, 1.0)):
        k = hue + offset
        k -= 6 * np.floor(k / 6)
        np.minimum(k, 4 - k, out=k)
        np.clip(k, 0, 1, out=k)
        k *= delta
        np.subtract(top, k, out=out[channel])
    return out


def color_jitter(rgb: np.ndarray, draws: dict) -> np.ndarray:
    """Apply brightness, contrast, saturation and hue in the drawn order."""
    img = np.ascontiguousarray(rgb.transpose(2, 0, 1), np.float32) / 255.0  # one plane for each channel
    for op in draws["apply_order"]:
        if op == "hue":
            if draws["hue"] != 0.0:
                img = _turn_hue(img, draws["hue"])
            continue
        factor = draws[op]
        if factor == 1.0:
            continue
        if op == "brightness":
            img *= factor
        else:
            grey = _grey(img)
            img *= factor
            img += (1 - factor) * (grey.mean() if op == "contrast" else grey)
        np.clip(img, 0, 1, out=img)
    return _round8(img * 255.0).transpose(1, 2, 0)


# ------------------------------------------------------------------ recipes

# Named preprocessing chains.  Deterministic recipes give the same tensor for
# the same image; augmenting recipes take per-row seeded draws.
RECIPES = {
    "archive_cnn": ("rgb", "bilinear", "tensor"),
    "archive_resnet": ("rgb", "bilinear", "tensor", "normalize"),
    "eval": ("rgb", "antialias", "tensor"),
    "augment_cnn": ("rgb", "shorter_side", "random_crop", "flip", "jitter", "tensor"),
    "augment_resnet": ("rgb", "antialias", "flip", "tensor"),
}


def run_recipe(rgb: np.ndarray, recipe: str, size: int = 224, seed: int = 0, epoch: int = 0, key: int = 0):
    """Run a named recipe on one RGB image; returns a 3 x size x size float32 tensor."""
    img = rgb
    tensor = None
    for step in RECIPES[recipe]:
        if step == "rgb":
            continue
        if step == "bilinear":
            img = resize_bilinear(img, size, size)
        elif step == "antialias":
            img = resize_antialias(img, size, size)
        elif step == "shorter_side":
            side = max(size, (size * 256) // 224)
            img = resize_for_training(img, *shorter_side_size(img.shape[0], img.shape[1], side))
        elif step == "random_crop":
            top, left, h, w, _ = draw_crop_box(img.shape[0], img.shape[1], seed, epoch, key)
            img = resize_for_training(img[top : top + h, left : left + w], size, size)
        elif step == "flip":
            if draw_flip(seed, epoch, key):
                img = flip_left_right(img)
        elif step == "jitter":
            img = color_jitter(img, draw_jitter(seed, epoch, key))
        elif step == "tensor":
            tensor = to_tensor(img)
        elif step == "normalize":
            tensor = normalize(tensor)
    return tensor
