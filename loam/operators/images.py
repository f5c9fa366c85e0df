"""Image kernels: format checks, PNG decoding to RGB, bilinear resizing and augmentation.

Each job hands Arrow record batches of ``(path, content, ...)`` rows to a
NumPy kernel with ``mapInArrow``. Decoding covers PNG (8 and 16 bits; grey,
grey with alpha, RGB, RGBA and palette; non-interlaced) with ``zlib``; a
JPEG is recognised and measured from its frame header but not decoded.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"
SIZE = 48
# Samples per pixel of each PNG colour type: grey, RGB, palette, grey and alpha, RGBA.
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Channels reported for each PNG colour type (a palette image is colour).
PNG_CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}


class ImageError(ValueError):
    """An image that cannot be read; ``reason`` is 'not_image', 'corrupt' or 'unsupported'."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


def _png_chunks(b: bytes) -> dict:
    pos, chunks = 8, {"IDAT": []}
    while True:
        if pos + 8 > len(b):
            raise ImageError("corrupt", "chunk header cut short")
        length, ctype = struct.unpack(">I4s", b[pos:pos + 8])
        end = pos + 12 + length
        if end > len(b):
            raise ImageError("corrupt", "chunk cut short")
        data = b[pos + 8:pos + 8 + length]
        if zlib.crc32(ctype + data) != struct.unpack(">I", b[pos + 8 + length:end])[0]:
            raise ImageError("corrupt", "chunk checksum")
        name = ctype.decode("latin-1")
        if name == "IDAT":
            chunks["IDAT"].append(data)
        elif name == "IEND":
            return chunks
        else:
            chunks.setdefault(name, data)
        pos = end


def _jpeg_header(b: bytes) -> tuple[int, int, int]:
    """(height, width, channels) from the frame header of a complete JPEG."""
    if not b.rstrip(b"\x00").endswith(b"\xff\xd9"):
        raise ImageError("corrupt", "no end marker")
    pos = 2
    while pos + 4 <= len(b):
        if b[pos] != 0xFF:
            raise ImageError("corrupt", "bad marker")
        marker = b[pos + 1]
        if marker in (0xD8, 0x01) or 0xD0 <= marker <= 0xD7:
            pos += 2
            continue
        seg = struct.unpack(">H", b[pos + 2:pos + 4])[0]
        if 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
            if pos + 10 > len(b):
                raise ImageError("corrupt", "frame header cut short")
            h, w, comps = struct.unpack(">HHB", b[pos + 5:pos + 10])
            return h, w, {1: 1, 3: 3, 4: 4}.get(comps, comps)
        pos += 2 + seg
    raise ImageError("corrupt", "no frame header")


def probe(content: bytes | None) -> tuple[int, int, int]:
    """(height, width, channels) of a complete PNG or JPEG; raises ImageError otherwise."""
    b = content or b""
    if not b:
        raise ImageError("corrupt", "empty file")
    if b.startswith(JPEG_SIGNATURE):
        return _jpeg_header(b)
    if not b.startswith(PNG_SIGNATURE):
        if PNG_SIGNATURE.startswith(b[:8]):
            raise ImageError("corrupt", "signature cut short")
        raise ImageError("not_image", "unknown format")
    return _png_pixels(b, decode=False)


def _png_info(b: bytes) -> tuple[int, int, int, int, int, dict]:
    chunks = _png_chunks(b)
    ihdr = chunks.get("IHDR")
    if ihdr is None or len(ihdr) < 13:
        raise ImageError("corrupt", "no header")
    w, h, depth, ctype, _, _, interlace = struct.unpack(">IIBBBBB", ihdr[:13])
    if ctype not in PNG_SAMPLES or w == 0 or h == 0:
        raise ImageError("corrupt", "bad header")
    if depth not in (8, 16) and not (depth in (1, 2, 4) and ctype in (0, 3)):
        raise ImageError("corrupt", "bad bit depth")
    return w, h, depth, ctype, bool(interlace), chunks


def _png_size(w: int, h: int, bits_per_pixel: int, interlaced: bool) -> int:
    """The bytes of filtered rows; an interlaced image has seven passes, each over every so many columns and rows."""
    passes = [(0, 8, 0, 8), (4, 8, 0, 8), (0, 4, 4, 8), (2, 4, 0, 4), (0, 2, 2, 4), (1, 2, 0, 2), (0, 1, 1, 2)] if interlaced else [(0, 1, 0, 1)]
    sizes = [(len(range(x, w, dx)), len(range(y, h, dy))) for x, dx, y, dy in passes]
    return sum(rows * (1 + math.ceil(columns * bits_per_pixel / 8)) for columns, rows in sizes if columns)


def _unfilter(raw: bytes, h: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the per-row PNG filters; returns (h, stride) bytes."""
    rows = np.frombuffer(raw, dtype=np.uint8)[: h * (stride + 1)].reshape(h, stride + 1)
    out = np.zeros((h, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.int32)
    for y in range(h):
        kind, line = rows[y, 0], rows[y, 1:].astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = (line.reshape(-1, bpp).cumsum(axis=0) % 256).reshape(-1) if stride % bpp == 0 else None
            if cur is None:
                cur = line.copy()
                for x in range(bpp, stride):
                    cur[x] = (cur[x] + cur[x - bpp]) % 256
        elif kind == 2:
            cur = (line + prior) % 256
        elif kind in (3, 4):
            cur = line.copy()
            pr = prior.tolist()
            c = cur.tolist()
            for x in range(stride):
                left = c[x - bpp] if x >= bpp else 0
                if kind == 3:
                    c[x] = (c[x] + ((left + pr[x]) >> 1)) % 256
                else:
                    up_left = pr[x - bpp] if x >= bpp else 0
                    p = left + pr[x] - up_left
                    pa_, pb, pc = abs(p - left), abs(p - pr[x]), abs(p - up_left)
                    pred = left if pa_ <= pb and pa_ <= pc else (pr[x] if pb <= pc else up_left)
                    c[x] = (c[x] + pred) % 256
            cur = np.asarray(c, dtype=np.int32)
        else:
            raise ImageError("corrupt", "bad filter")
        out[y] = cur
        prior = cur
    return out


def _png_pixels(b: bytes, decode: bool = True):
    w, h, depth, ctype, interlaced, chunks = _png_info(b)
    samples = PNG_SAMPLES[ctype]
    bits_per_pixel = samples * depth
    stride = math.ceil(w * bits_per_pixel / 8)
    try:
        raw = zlib.decompress(b"".join(chunks["IDAT"]))
    except zlib.error as ex:
        raise ImageError("corrupt", f"compressed data: {ex}") from ex
    if len(raw) < _png_size(w, h, bits_per_pixel, interlaced):
        raise ImageError("corrupt", "too little image data")
    if not decode:
        return h, w, PNG_CHANNELS[ctype]
    if interlaced:
        raise ImageError("unsupported", "interlaced")
    data = _unfilter(raw, h, stride, max(1, bits_per_pixel // 8))
    if depth == 16:
        px = data.reshape(h, w, samples * 2)[:, :, 0::2]
    elif depth == 8:
        px = data.reshape(h, w, samples)
    else:
        bits = np.unpackbits(data, axis=1)[:, : w * depth].reshape(h, w, depth)
        vals = bits.dot(1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
        px = (vals * (255 // ((1 << depth) - 1))).astype(np.uint8)[:, :, None] if ctype == 0 else vals[:, :, None]
    if ctype == 3:
        colours = chunks.get("PLTE", b"")
        if len(colours) % 3:
            raise ImageError("corrupt", "palette")
        pal = np.frombuffer(colours, dtype=np.uint8).reshape(-1, 3)
        if pal.size == 0 or px.max() >= len(pal):
            raise ImageError("corrupt", "palette")
        px = pal[px[:, :, 0]]
    return h, w, px


def decode_rgb(content: bytes | None) -> np.ndarray:
    """(height, width, 3) uint8 RGB; grey is copied to three channels and alpha dropped."""
    b = content or b""
    if not b.startswith(PNG_SIGNATURE):
        probe(b)
        raise ImageError("unsupported", "only PNG pixels are decoded")
    _, _, px = _png_pixels(b)
    if px.shape[2] in (1, 2):
        return np.repeat(px[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(px[:, :, :3])


def _axis_weights(n_in: int, n_out: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source indices and weights of bilinear sampling with half-pixel centres."""
    src = (np.arange(n_out) + 0.5) * (n_in / n_out) - 0.5
    src = np.clip(src, 0, n_in - 1)
    i0 = np.floor(src).astype(np.int64)
    i1 = np.minimum(i0 + 1, n_in - 1)
    return i0, i1, src - i0


def resize_bilinear(img: np.ndarray, height: int = SIZE, width: int = SIZE) -> np.ndarray:
    """Bilinear resize with half-pixel centres, aspect ratio ignored; float64 result."""
    y0, y1, wy = _axis_weights(img.shape[0], height)
    x0, x1, wx = _axis_weights(img.shape[1], width)
    f = img.astype(np.float64)
    top = f[y0][:, x0] * (1 - wx)[None, :, None] + f[y0][:, x1] * wx[None, :, None]
    bottom = f[y1][:, x0] * (1 - wx)[None, :, None] + f[y1][:, x1] * wx[None, :, None]
    return top * (1 - wy)[:, None, None] + bottom * wy[:, None, None]


def to_bytes(img: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(img), 0, 255).astype(np.uint8)


def augment(img: np.ndarray, angle_deg: float, zoom: float, shift_x: float, shift_y: float, flip: bool) -> np.ndarray:
    """One random-affine variant of an (h, w, c) float image; outside pixels repeat the nearest edge.

    Each output pixel samples the source by the inverse of: horizontal flip,
    then rotation and zoom about the centre, then a shift by a fraction of
    the size, with bilinear interpolation.
    """
    h, w = img.shape[:2]
    yy, xx = np.meshgrid(np.arange(h, dtype=np.float64), np.arange(w, dtype=np.float64), indexing="ij")
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    u, v = xx - cx - shift_x * w, yy - cy - shift_y * h
    a = math.radians(angle_deg)
    cos_a, sin_a = math.cos(a), math.sin(a)
    sx = (cos_a * u + sin_a * v) / zoom + cx
    sy = (-sin_a * u + cos_a * v) / zoom + cy
    if flip:
        sx = (w - 1) - sx
    sx, sy = np.clip(sx, 0, w - 1), np.clip(sy, 0, h - 1)
    x0, y0 = np.floor(sx).astype(np.int64), np.floor(sy).astype(np.int64)
    x1, y1 = np.minimum(x0 + 1, w - 1), np.minimum(y0 + 1, h - 1)
    fx, fy = (sx - x0)[..., None], (sy - y0)[..., None]
    top = img[y0, x0] * (1 - fx) + img[y0, x1] * fx
    bottom = img[y1, x0] * (1 - fx) + img[y1, x1] * fx
    return top * (1 - fy) + bottom * fy


def convolve(images: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """A 3 x 3 convolution with stride 2 over (n, height, width, channels) images; negative results become 0.

    Output cell (y, x) sees the rows 2y-1 to 2y+1 and the columns 2x-1 to 2x+1,
    with zeros outside the image. ``weights`` has one row per output channel,
    its inputs in row, column, channel order.
    """
    height, width = (images.shape[1] + 1) // 2, (images.shape[2] + 1) // 2
    padded = np.pad(images, ((0, 0), (1, 1), (1, 1), (0, 0)))
    seen = [padded[:, r:r + 2 * height - 1:2, c:c + 2 * width - 1:2] for r in range(3) for c in range(3)]
    return np.maximum(np.concatenate(seen, axis=3) @ weights.T + bias, 0)


def backbone_features(images: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The mean of each channel of the last of several convolution layers, as (n, channels)."""
    for weights, bias in layers:
        images = convolve(images, weights, bias)
    return images.mean(axis=(1, 2))


# ---------------------------------------------------------------- batch kernels

# Images and floats that are held at a time, however long Spark's batches are.
IMAGES_AT_ONCE = 64
FLOATS_AT_ONCE = 1 << 22


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that a task's memory does not grow with its input."""
    for b in batches:
        for first in range(0, b.num_rows, IMAGES_AT_ONCE):
            yield b.slice(first, IMAGES_AT_ONCE)


PROBE_SCHEMA = "path string, readable boolean, height int, width int, channels int, reason string"


def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in few_at_once(batches):
        out = {"readable": [], "height": [], "width": [], "channels": [], "reason": []}
        for c in b.column("content").to_pylist():
            try:
                h, w, ch = probe(c)
                vals = (True, h, w, ch, None)
            except ImageError as ex:
                vals = (False, None, None, None, ex.reason)
            for k, v in zip(out, vals):
                out[k].append(v)
        yield pa.RecordBatch.from_pydict({
            "path": b.column("path"), "readable": pa.array(out["readable"], pa.bool_()),
            "height": pa.array(out["height"], pa.int32()), "width": pa.array(out["width"], pa.int32()),
            "channels": pa.array(out["channels"], pa.int32()), "reason": pa.array(out["reason"], pa.string()),
        })


RESIZED_SCHEMA = "path string, reason string, pixels binary"
RESIZED_FLOATS_SCHEMA = "path string, reason string, pixels array<float>"


def resize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode, convert to RGB and resize to 48 x 48; pixels are 6912 bytes in row, column, RGB order."""
    for b in few_at_once(batches):
        reasons, pixels = [], []
        for c in b.column("content").to_pylist():
            try:
                pixels.append(to_bytes(resize_bilinear(decode_rgb(c))).tobytes())
                reasons.append(None)
            except ImageError as ex:
                pixels.append(None)
                reasons.append(ex.reason)
        yield pa.RecordBatch.from_pydict({"path": b.column("path"), "reason": pa.array(reasons, pa.string()),
                                          "pixels": pa.array(pixels, pa.binary())})


def unit_float_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes in ``pixels`` as floats in [0, 1], each byte divided by 255; other columns stay."""
    for b in few_at_once(batches):
        floats = [None if c is None else np.frombuffer(c, np.uint8).astype(np.float32) / 255 for c in b.column("pixels").to_pylist()]
        yield b.set_column(b.schema.get_field_index("pixels"), "pixels", pa.array(floats, pa.list_(pa.float32())))


def resize_float_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like :func:`resize_batches`, with the pixels as floats in [0, 1]."""
    return unit_float_batches(resize_batches(batches))


def resize_decoded_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resize decoded ``(path, height, width, channels, data)`` rows; data has grey, BGR or BGRA bytes."""
    for b in few_at_once(batches):
        pixels = []
        for h, w, channels, data in zip(*(b.column(c).to_pylist() for c in ("height", "width", "channels", "data")), strict=True):
            stored = np.frombuffer(data, np.uint8).reshape(h, w, channels)
            rgb = np.repeat(stored, 3, axis=2) if channels == 1 else stored[:, :, 2::-1]
            pixels.append(to_bytes(resize_bilinear(rgb)).tobytes())
        yield pa.RecordBatch.from_pydict({"path": b.column("path"), "pixels": pa.array(pixels, pa.binary())})


def _hashed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(32)


def shuffled(positions: np.ndarray, keys: np.ndarray, n: int, rounds: int = 6) -> np.ndarray:
    """A permutation of the numbers below ``n`` for each key, calculated for the given positions alone.

    Both halves of a number's bits are mixed by turns with a hash of the other and
    the key, which only permutes them; results from ``n`` on are mixed again.
    """
    half = np.uint64(max(1, math.ceil((n - 1).bit_length() / 2)))
    mask, found = (np.uint64(1) << half) - np.uint64(1), positions.astype("u8")
    open_ = np.arange(len(found))
    while len(open_):
        left, right = found[open_] >> half, found[open_] & mask
        for i in range(rounds):
            mixed = _hashed(_hashed(keys[open_].astype("u8") + np.uint64(i << 32)) + right)
            left, right = right, left ^ (mixed & mask)
        found[open_] = left << half | right
        open_ = open_[found[open_] >= n]
    return found.astype("i8")


CHW_SCHEMA = "path string, height int, width int, pixels_chw array<float>"


def channels_first_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode at stored size to RGB floats in [0, 1] and transpose to channel, row, column order."""
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        path, height, width, pixels = zip(*rows, strict=True)
        return pa.RecordBatch.from_pydict({
            "path": pa.array(path, pa.string()), "height": pa.array(height, pa.int32()), "width": pa.array(width, pa.int32()),
            "pixels_chw": pa.array(pixels, pa.list_(pa.float32())),
        })

    rows, floats = [], 0
    for b in few_at_once(batches):
        for path, c in zip(b.column("path").to_pylist(), b.column("content")):
            try:
                rgb = decode_rgb(c.as_py())
            except ImageError:
                continue
            rows.append((path, rgb.shape[0], rgb.shape[1], (rgb.transpose(2, 0, 1).astype(np.float32) / np.float32(255)).reshape(-1)))
            floats += rgb.size
            if floats >= FLOATS_AT_ONCE:
                yield batch(rows)
                rows, floats = [], 0
    if rows:
        yield batch(rows)


AUGMENTED_SCHEMA = "path string, copy int, pixels array<float>"


def augment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each row's affine parameters to its 48 x 48 x 3 byte image; floats in [0, 1]."""
    for b in few_at_once(batches):
        cols = {k: b.column(k).to_pylist() for k in ("pixels", "angle", "zoom", "shift_x", "shift_y", "flip")}
        out = []
        for i, px in enumerate(cols["pixels"]):
            img = np.frombuffer(px, dtype=np.uint8).reshape(SIZE, SIZE, 3).astype(np.float64)
            res = augment(img, cols["angle"][i], cols["zoom"][i], cols["shift_x"][i], cols["shift_y"][i],
                          cols["flip"][i])
            out.append((np.clip(res, 0, 255) / 255.0).astype(np.float32).reshape(-1))
        yield pa.RecordBatch.from_pydict({"path": b.column("path"), "copy": b.column("copy"),
                                          "pixels": pa.array(out, pa.list_(pa.float32()))})
