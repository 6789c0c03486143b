import math

import numpy as np
import pytest

from imageframe.functions import pixels as K
from images_for_tests import pattern


def naive_bilinear(img, h, w):
    H, W, _ = img.shape
    out = np.zeros((h, w, 3))
    for y in range(h):
        sy = min(max((y + 0.5) * H / h - 0.5, 0), H - 1)
        y0 = int(math.floor(sy)); y1 = min(y0 + 1, H - 1); fy = sy - y0
        for x in range(w):
            sx = min(max((x + 0.5) * W / w - 0.5, 0), W - 1)
            x0 = int(math.floor(sx)); x1 = min(x0 + 1, W - 1); fx = sx - x0
            top = img[y0, x0] * (1 - fx) + img[y0, x1] * fx
            bottom = img[y1, x0] * (1 - fx) + img[y1, x1] * fx
            out[y, x] = top * (1 - fy) + bottom * fy
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def naive_triangle(img, h, w):
    def weights(n_in, n_out):
        scale = n_in / n_out
        r = max(scale, 1.0)
        m = np.zeros((n_out, n_in))
        for i in range(n_out):
            c = (i + 0.5) * scale
            for j in range(n_in):
                m[i, j] = max(0.0, 1 - abs(j + 0.5 - c) / r)
            m[i] /= m[i].sum()
        return m

    wy, wx = weights(img.shape[0], h), weights(img.shape[1], w)
    out = np.zeros((h, w, 3))
    for c in range(3):
        out[:, :, c] = wy @ img[:, :, c].astype(float) @ wx.T
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


@pytest.mark.parametrize("shape,out", [((9, 13), (6, 4)), ((3, 5), (11, 7)), ((1, 1), (4, 4)), ((8, 8), (8, 8))])
def test_bilinear_matches_loops(shape, out):
    img = pattern(*shape, 3, seed=1)
    assert np.array_equal(K.resize_bilinear(img, *out), naive_bilinear(img, *out))


@pytest.mark.parametrize("shape,out", [((20, 30), (7, 9)), ((4, 6), (9, 10)), ((1, 1), (3, 3))])
def test_triangle_matches_loops(shape, out):
    img = pattern(*shape, 3, seed=2)
    assert np.array_equal(K.resize_antialias(img, *out), naive_triangle(img, *out))


def test_one_pixel_gives_constant_image():
    img = np.array([[[10, 20, 30]]], np.uint8)
    out = K.resize_bilinear(img, 5, 5)
    assert (out == img[0, 0]).all()


def test_antialias_keeps_means_when_shrinking():
    img = pattern(300, 260, 3, seed=3)
    out = K.resize_antialias(img, 224, 224)
    assert np.allclose(out.reshape(-1, 3).mean(0), img.reshape(-1, 3).mean(0), rtol=0.01)


def test_shorter_side_sizes():
    assert K.shorter_side_size(100, 200) == (256, 512)
    assert K.shorter_side_size(300, 200) == (384, 256)
    assert K.shorter_side_size(1, 1) == (256, 256)
    assert K.shorter_side_size(3, 7) == (256, 597)


def test_tensor_layout_is_channel_row_column():
    img = pattern(2, 3, 3, seed=5)
    t = K.to_tensor(img)
    assert t.shape == (3, 2, 3)
    assert t.dtype == np.float32
    assert t[1, 1, 2] == np.float32(img[1, 2, 1]) / np.float32(255)


def test_normalize_per_channel():
    t = np.ones((3, 2, 2), np.float32)
    out = K.normalize(t)
    for c in range(3):
        assert np.allclose(out[c], (1 - K.IMAGENET_MEAN[c]) / K.IMAGENET_STD[c])


def test_flip_twice_is_identity_and_draws_are_stable():
    img = pattern(4, 5, 3)
    assert np.array_equal(K.flip_left_right(K.flip_left_right(img)), img)
    draws = [K.draw_flip(123, 1, k) for k in range(2000)]
    assert draws == [K.draw_flip(123, 1, k) for k in range(2000)]
    share = sum(draws) / len(draws)
    assert abs(share - 0.5) <= 3 / math.sqrt(2 * len(draws))
    assert draws != [K.draw_flip(123, 2, k) for k in range(2000)]


def test_crop_box_fits_and_keeps_area():
    for key in range(300):
        h, w = 256, 256 + key
        top, left, bh, bw, fallback = K.draw_crop_box(h, w, 123, 1, key)
        assert 0 <= top and 0 <= left and top + bh <= h and left + bw <= w
        if not fallback:
            assert 0.8 * h * w <= bh * bw <= h * w


def test_jitter_neutral_draws_leave_image_unchanged_and_range_holds():
    img = pattern(6, 7, 3, seed=6)
    neutral = {"brightness": 1.0, "contrast": 1.0, "saturation": 1.0, "hue": 0.0, "apply_order": list(K.JITTER_OPS)}
    assert np.array_equal(K.color_jitter(img, neutral), img)
    for key in range(20):
        d = K.draw_jitter(123, 1, key)
        assert sorted(d["apply_order"]) == sorted(K.JITTER_OPS)
        assert 0.8 <= d["brightness"] <= 1.2 and -0.1 <= d["hue"] <= 0.1
        out = K.color_jitter(img, d)
        assert out.dtype == np.uint8


@pytest.mark.parametrize("recipe", sorted(K.RECIPES))
def test_recipes_give_model_ready_tensors(recipe):
    t = K.run_recipe(pattern(30, 40, 3), recipe, size=16, seed=1, epoch=1, key=5)
    assert t.shape == (3, 16, 16)
    if recipe != "archive_resnet":
        assert 0 <= t.min() and t.max() <= 1


def test_resizing_for_training_is_the_antialiased_resize_within_one_level():
    for height, width in ((5, 90), (70, 40), (16, 16), (1, 3)):
        img = pattern(height, width, 3, seed=height)
        for size in ((16, 16), (40, 75)):
            plain, fast = K.resize_antialias(img, *size), K.resize_for_training(img, *size)
            assert fast.shape == plain.shape and np.abs(fast.astype(int) - plain).max() <= 1 and (fast != plain).mean() < 0.01


def test_a_third_of_the_colour_circle_turns_red_into_green():
    img = np.array([[[200, 40, 40], [90, 90, 90], [0, 0, 0]]], np.uint8)
    draws = {"brightness": 1.0, "contrast": 1.0, "saturation": 1.0, "hue": 1 / 3, "apply_order": list(K.JITTER_OPS)}
    assert K.color_jitter(img, draws).tolist() == [[[40, 200, 40], [90, 90, 90], [0, 0, 0]]]
