"""Independent NumPy statements of the pixel jobs, used only to check them.

These are written directly from the stated formulas (padding with
``np.pad``, explicit sums), separately from the library's kernels.
"""

from __future__ import annotations

import math
import re
from fractions import Fraction

import numpy as np

_SEP = rb"(?:[ \t\n\r\x0b\x0c]|#[^\n\r]*)+"
_HEADER = re.compile(rb"P5" + _SEP + rb"(\d+)" + _SEP + rb"(\d+)" + _SEP + rb"(\d+)[ \t\n\r\x0b\x0c]", re.S)
_IMAGE_PATH = re.compile(r"/s(\d+)/(\d+)\.pgm$")


def decode(content):
    """(pixels or None, error or None) of a binary PGM file."""
    if content is None or len(content) == 0:
        return None, "empty"
    m = _HEADER.match(content)
    if not m or int(m.group(3)) != 255 or int(m.group(1)) == 0 or int(m.group(2)) == 0:
        return None, "unreadable"
    w, h = int(m.group(1)), int(m.group(2))
    body = content[m.end():]
    if len(body) < w * h:
        return None, "truncated"
    if len(body) > w * h:
        return None, "unreadable"
    return np.frombuffer(body, dtype=np.uint8).reshape(h, w), None


def image_path(path):
    """(subject n, image j) of a labelled image path, else None."""
    m = _IMAGE_PATH.search(path)
    if not m or int(m.group(1)) <= 0 or int(m.group(2)) <= 0:
        return None
    return int(m.group(1)), int(m.group(2))


def sums(px):
    flat = px.astype(np.int64).ravel()
    return int(flat.sum()), int((flat * np.arange(1, flat.size + 1)).sum())


def _pad(img, r, mode):
    out = img
    for axis in (0, 1):
        widths = [(0, 0), (0, 0)]
        widths[axis] = (r, r)
        m = mode if out.shape[axis] > 1 else "edge"
        out = np.pad(out, widths, mode=m)
    return out


def gaussian5(img):
    k = np.array([1, 4, 6, 4, 1])
    p = _pad(img.astype(np.int64), 2, "reflect")
    h, w = img.shape
    acc = np.zeros((h, w), dtype=np.int64)
    for dy in range(5):
        for dx in range(5):
            acc += k[dy] * k[dx] * p[dy:dy + h, dx:dx + w]
    return (acc + 128) // 256


def median3(img):
    p = _pad(img, 1, "edge")
    h, w = img.shape
    stack = np.stack([p[dy:dy + h, dx:dx + w] for dy in range(3) for dx in range(3)])
    return np.median(stack, axis=0).astype(np.int64)


def equalize(img):
    n = img.size
    cdf = np.cumsum(np.bincount(img.ravel(), minlength=256))
    cmin = int(cdf[img.min()])
    if n == cmin:
        return img.astype(np.int64)
    lut = np.array([round(Fraction(int(cdf[v] - cmin) * 255, n - cmin)) for v in range(256)])
    return lut[img]


def unsharp(img):
    d = np.arange(-4, 5)
    k = np.exp(-(d ** 2) / 200.0)
    k = k / k.sum()
    p = _pad(img.astype(np.float64), 4, "reflect")
    h, w = img.shape
    across = sum(k[i] * p[:, i:i + w] for i in range(9))
    blur = sum(k[i] * across[i:i + h, :] for i in range(9))
    blur = np.clip(np.rint(blur), 0, 255)
    return np.clip(np.rint(1.5 * img - 0.5 * blur), 0, 255)


def resize_bilinear(img, out_h=160, out_w=160):
    h, w = img.shape
    src = img.astype(np.float64)
    ys = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    xs = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    fy = (ys - y0)[:, None]
    fx = (xs - x0)[None, :]
    top = src[y0][:, x0] * (1 - fx) + src[y0][:, x1] * fx
    bot = src[y1][:, x0] * (1 - fx) + src[y1][:, x1] * fx
    return np.clip(np.rint(top * (1 - fy) + bot * fy), 0, 255)


def spectrum(img):
    f = np.fft.fftshift(np.fft.fft2(img.astype(np.float64)))
    return 20.0 * np.log(np.abs(f) + 1.0)


def bgr_grey(px):
    b, g, r = (px[..., i].astype(np.int64) for i in range(3))
    return (1868 * b + 9617 * g + 4899 * r + 8192) // 16384


def frame_pixels(image):
    """uint8 array (h, w, c) of an image struct, or None when absent or malformed."""
    if image is None or image["data"] is None:
        return None
    h, w, c = image["height"], image["width"], image["channels"]
    if None in (h, w, c) or len(image["data"]) != h * w * c:
        return None
    return np.frombuffer(image["data"], dtype=np.uint8).reshape(h, w, c)


def trunc(x):
    return int(math.trunc(x))


def _mirror(i, n):
    """Index i mirrored into 0..n-1 without repeating the edge."""
    if n == 1:
        return 0
    while i < 0 or i >= n:
        i = -i if i < 0 else 2 * (n - 1) - i
    return i


def canny_loops(img, low=50.0, high=150.0):
    """Canny edge map by explicit per-pixel loops: Sobel, L1 magnitude, 4-direction suppression, hysteresis."""
    h, w = img.shape

    def p(y, x):
        return int(img[_mirror(y, h), _mirror(x, w)])

    mag = np.zeros((h, w))
    gxs = np.zeros((h, w))
    gys = np.zeros((h, w))
    for y in range(h):
        for x in range(w):
            gx = (p(y - 1, x + 1) + 2 * p(y, x + 1) + p(y + 1, x + 1)) - (p(y - 1, x - 1) + 2 * p(y, x - 1) + p(y + 1, x - 1))
            gy = (p(y + 1, x - 1) + 2 * p(y + 1, x) + p(y + 1, x + 1)) - (p(y - 1, x - 1) + 2 * p(y - 1, x) + p(y - 1, x + 1))
            gxs[y, x], gys[y, x], mag[y, x] = gx, gy, abs(gx) + abs(gy)

    def m(y, x):
        return mag[y, x] if 0 <= y < h and 0 <= x < w else 0.0

    t22, t67 = math.tan(math.radians(22.5)), math.tan(math.radians(67.5))
    weak = np.zeros((h, w), dtype=bool)
    strong = np.zeros((h, w), dtype=bool)
    for y in range(h):
        for x in range(w):
            gx, gy, v = gxs[y, x], gys[y, x], mag[y, x]
            if abs(gy) <= t22 * abs(gx):
                a, b = (0, -1), (0, 1)
            elif abs(gy) > t67 * abs(gx):
                a, b = (-1, 0), (1, 0)
            elif gx * gy > 0:
                a, b = (-1, -1), (1, 1)
            else:
                a, b = (-1, 1), (1, -1)
            if v > m(y + a[0], x + a[1]) and v >= m(y + b[0], x + b[1]):
                weak[y, x] = v > low
                strong[y, x] = v > high
    edges = np.zeros((h, w), dtype=bool)
    stack = list(zip(*np.nonzero(strong)))
    while stack:
        y, x = stack.pop()
        if edges[y, x]:
            continue
        edges[y, x] = True
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                yy, xx = y + dy, x + dx
                if 0 <= yy < h and 0 <= xx < w and weak[yy, xx] and not edges[yy, xx]:
                    stack.append((yy, xx))
    return edges


def hog_loops(img, cell=8, block=2, orientations=9):
    """HOG by explicit loops: centred differences, unsigned bins, cell means, L2-Hys blocks."""
    x = img.astype(np.float64) / 255.0
    h, w = x.shape
    cy, cx = h // cell, w // cell
    hist = np.zeros((cy, cx, orientations))
    for r in range(cy * cell):
        for c in range(cx * cell):
            gx = x[r, c + 1] - x[r, c - 1] if 0 < c < w - 1 else 0.0
            gy = x[r + 1, c] - x[r - 1, c] if 0 < r < h - 1 else 0.0
            ang = math.degrees(math.atan2(gy, gx)) % 180.0
            b = min(int(ang / (180.0 / orientations)), orientations - 1)
            hist[r // cell, c // cell, b] += math.hypot(gx, gy)
    hist /= cell * cell
    out = []
    for i in range(cy - block + 1):
        for j in range(cx - block + 1):
            v = hist[i : i + block, j : j + block].ravel()
            v = v / math.sqrt(float((v * v).sum()) + 1e-10)
            v = np.minimum(v, 0.2)
            v = v / math.sqrt(float((v * v).sum()) + 1e-10)
            out.extend(v)
    return np.array(out)


def clahe_loops(img, clip=2.0, grid=8):
    """CLAHE by explicit loops: mirrored tiles, clipped and redistributed histograms, bilinear blend."""
    h, w = img.shape
    th, tw = -(-h // grid), -(-w // grid)
    area = th * tw
    limit = max(1, int(clip * area / 256))
    luts = np.zeros((grid, grid, 256))
    for ty in range(grid):
        for tx in range(grid):
            hist = [0] * 256
            for y in range(ty * th, (ty + 1) * th):
                for x in range(tx * tw, (tx + 1) * tw):
                    hist[int(img[_mirror(y, h), _mirror(x, w)])] += 1
            excess = sum(max(c - limit, 0) for c in hist)
            hist = [min(c, limit) for c in hist]
            add, rest = divmod(excess, 256)
            hist = [c + add for c in hist]
            if rest:
                step = max(256 // rest, 1)
                for i in range(rest):
                    hist[i * step] += 1
            total = 0
            for v in range(256):
                total += hist[v]
                luts[ty, tx, v] = min(max(np.rint(total * 255.0 / area), 0), 255)
    out = np.zeros((h, w), dtype=np.int64)
    for y in range(h):
        gy = (y + 0.5) / th - 0.5
        y0 = math.floor(gy)
        fy = gy - y0
        ya, yb = min(max(y0, 0), grid - 1), min(max(y0 + 1, 0), grid - 1)
        for x in range(w):
            gx = (x + 0.5) / tw - 0.5
            x0 = math.floor(gx)
            fx = gx - x0
            xa, xb = min(max(x0, 0), grid - 1), min(max(x0 + 1, 0), grid - 1)
            v = int(img[y, x])
            top = luts[ya, xa, v] * (1 - fx) + luts[ya, xb, v] * fx
            bottom = luts[yb, xa, v] * (1 - fx) + luts[yb, xb, v] * fx
            out[y, x] = min(max(np.rint(top * (1 - fy) + bottom * fy), 0), 255)
    return out
