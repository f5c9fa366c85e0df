"""Image kernels and jobs on images built by the tests themselves."""

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loam.operators import images as im
from loam.plans import images as ip


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_png(px: np.ndarray, ctype: int, filters=(0, 1, 2, 3, 4)) -> bytes:
    """A small PNG encoder for tests: each row uses the next filter of ``filters`` in turn."""
    h, w = px.shape[:2]
    bpp = px.shape[2] if px.ndim == 3 else 1
    rows = px.reshape(h, w * bpp).astype(np.int32)
    out = bytearray()
    prior = np.zeros(w * bpp, dtype=np.int32)
    for y in range(h):
        kind = filters[y % len(filters)]
        cur = rows[y]
        enc = []
        for x in range(w * bpp):
            left = cur[x - bpp] if x >= bpp else 0
            up = prior[x]
            ul = prior[x - bpp] if x >= bpp else 0
            pred = [0, left, up, (left + up) // 2, _paeth(left, up, ul)][kind]
            enc.append((cur[x] - pred) % 256)
        out.append(kind)
        out.extend(bytes(enc))
        prior = cur
    ihdr = struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)
    return im.PNG_SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(bytes(out))) + _chunk(b"IEND", b"")


def test_png_round_trip_all_filters():
    rng = np.random.default_rng(3)
    rgb = rng.integers(0, 256, (7, 5, 3), dtype=np.uint8)
    assert np.array_equal(im.decode_rgb(encode_png(rgb, 2)), rgb)
    rgba = rng.integers(0, 256, (4, 6, 4), dtype=np.uint8)
    assert np.array_equal(im.decode_rgb(encode_png(rgba, 6)), rgba[:, :, :3])
    grey = rng.integers(0, 256, (5, 5), dtype=np.uint8)
    assert np.array_equal(im.decode_rgb(encode_png(grey, 0)), np.repeat(grey[:, :, None], 3, axis=2))
    assert im.probe(encode_png(rgba, 6)) == (4, 6, 4)


def test_unreadable_reasons():
    good = encode_png(np.zeros((3, 3, 3), dtype=np.uint8), 2)
    for content, reason in ((good[:-20], "corrupt"), (b"", "corrupt"), (b"a made-up note, not an image", "not_image")):
        try:
            im.probe(content)
        except im.ImageError as ex:
            assert ex.reason == reason
        else:
            raise AssertionError("must not be readable")


def test_resize_constant_and_exact_halving():
    const = np.full((17, 9, 3), 77, dtype=np.uint8)
    assert np.all(im.to_bytes(im.resize_bilinear(const)) == 77)
    img = np.arange(96 * 96 * 3, dtype=np.float64).reshape(96, 96, 3) % 251
    half = im.resize_bilinear(img)
    want = (img[0::2, 0::2] + img[1::2, 0::2] + img[0::2, 1::2] + img[1::2, 1::2]) / 4
    assert np.allclose(half, want)


def test_augment_neutral_and_flip():
    img = np.random.default_rng(5).random((48, 48, 3))
    assert np.allclose(im.augment(img, 0.0, 1.0, 0.0, 0.0, False), img)
    assert np.allclose(im.augment(img, 0.0, 1.0, 0.0, 0.0, True), img[:, ::-1])


def test_quotas_example():
    assert ip.valid_quotas({"a": 60, "b": 40}) == {"a": 9, "b": 6}
    q = ip.valid_quotas({"x": 1, "y": 1, "z": 1})
    assert q == {"x": 1, "y": 0, "z": 0}


def test_stratified_split_counts_and_stability(spark):
    rows = [(f"images/train/{c}/{i}.png", c) for c, n in (("a", 60), ("b", 40)) for i in range(n)]
    df = spark.createDataFrame(rows, "path string, label string")
    s1 = ip.stratified_split(df)
    s2 = ip.stratified_split(df.repartition(5))
    got = {r.label: r["count"] for r in s1.where(F.col("split") == "valid").groupBy("label").count().collect()}
    assert got == {"a": 9, "b": 6}
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))


def test_score_helpers(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([1.0, 1.0],)], "a array<double>")
    got = df.select(ip.argmax_first(F.col("a")).alias("p"), ip.minmax_scale(F.col("a")).alias("s")).collect()
    assert got[0].p == 1 and got[0].s == [0.0, 1.0, 1.0]
    assert got[1].s is None
    lse = spark.createDataFrame([([1000.0, 1000.0],)], "a array<double>").select(ip.log_sum_exp(F.col("a"))).first()[0]
    assert abs(lse - (1000 + np.log(2))) < 1e-9


def file_batch(n):
    """One long batch of small pictures and a file that is no picture."""
    contents = [encode_png(np.full((8, 8, 3), i % 256, np.uint8), 2) for i in range(n - 1)] + [b"text"]
    return pa.RecordBatch.from_pydict({"path": [f"{i}.png" for i in range(n)], "content": pa.array(contents, pa.binary())})


def test_resized_floats_come_in_short_batches():
    found = list(im.resize_float_batches(iter([file_batch(200)])))
    assert sum(b.num_rows for b in found) == 200 and max(b.num_rows for b in found) <= im.IMAGES_AT_ONCE
    rows = [r for b in found for r in b.to_pylist()]
    assert rows[-1]["pixels"] is None and rows[-1]["reason"] == "not_image"
    assert all(np.allclose(r["pixels"], i / 255) for i, r in enumerate(rows[:-1]))


def test_channel_first_images_come_in_short_batches(monkeypatch):
    monkeypatch.setattr(im, "FLOATS_AT_ONCE", 10 * 8 * 8 * 3)
    found = list(im.channels_first_batches(iter([file_batch(42)])))
    assert [b.num_rows for b in found] == [10, 10, 10, 10, 1]


def test_augmented_images_come_in_short_batches():
    n = 150
    batch = pa.RecordBatch.from_pydict({
        "path": [str(i) for i in range(n)], "copy": pa.array([0] * n, pa.int32()), "pixels": [bytes([i]) * 6912 for i in range(n)],
        "angle": [0.0] * n, "zoom": [1.0] * n, "shift_x": [0.0] * n, "shift_y": [0.0] * n, "flip": [False] * n})
    found = list(im.augment_batches(iter([batch])))
    assert [b.num_rows for b in found] == [64, 64, 22]
    assert all(np.allclose(r["pixels"], i / 255) for i, r in enumerate(r for b in found for r in b.to_pylist()))


def test_pixels_become_features_in_short_batches():
    batch = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(130)], "pixels": [bytes([i, 255]) for i in range(129)] + [None]})
    found = list(im.unit_float_batches(iter([batch])))
    assert [b.num_rows for b in found] == [64, 64, 2]
    assert found[2].to_pylist() == [{"path": "128", "pixels": [np.float32(128) / np.float32(255), 1.0]}, {"path": "129", "pixels": None}]
