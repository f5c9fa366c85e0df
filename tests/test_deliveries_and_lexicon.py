"""Later image deliveries, interlaced PNG, epoch orders, and the learned lexicon."""

import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loam.operators import images as im
from loam.plans import images, translation
from loam.plans.image_deliveries import append_images, extended_labels


def png(pixels, interlaced=False):
    """A PNG file with unfiltered RGB rows; with ``interlaced``, rows of the seven passes."""
    h, w, _ = pixels.shape
    passes = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)] if interlaced else [(0, 0, 1, 1)]
    rows = b"".join(b"\0" + row.tobytes() for x, y, dx, dy in passes for row in pixels[y::dy, x::dx] if row.size)

    def chunk(name, data):
        return struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data))
    return (im.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, int(interlaced)))
            + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b""))


def test_interlaced_images_are_readable():
    pixels = np.random.default_rng(1).integers(0, 256, (9, 13, 3), dtype=np.uint8)
    assert im.probe(png(pixels)) == im.probe(png(pixels, interlaced=True)) == (9, 13, 3)


def test_a_delivery_is_added_once(spark, tmp_path):
    rng = np.random.default_rng(2)
    pictures = {f"images/train/{label}/{i}.png": rng.integers(0, 256, (20 + i, 30, 3), dtype=np.uint8)
                for label in ("b", "new + é", "a new") for i in range(4)}
    pictures["images/test/12.png"] = rng.integers(0, 256, (48, 48, 3), dtype=np.uint8)
    contents = {p: png(x) for p, x in pictures.items()}
    # an interlaced one, which only the image source decodes, and files that cannot be used
    contents["images/train/b/0.png"] = png(pictures["images/train/b/0.png"], interlaced=True)
    contents |= {"images/test/x.png": contents["images/test/12.png"], "images/train/b/empty.png": b"", "images/train/b/cut.png": contents["images/test/12.png"][:99]}
    old = png(np.full((5, 5, 3), 7, np.uint8))
    first = [(f"images/train/{label}/old.png", old) for label in "bd"] + [("images/train/b/1.png", old), ("images/train/b/bad.png", b"")]
    data, store, folder = tmp_path / "data", f"{tmp_path}/store", tmp_path / "delivery"
    spark.createDataFrame(first, "path string, content binary").write.parquet(f"{data}/image_files.parquet")
    before = {r.path: r for r in images.prepare_images(spark, str(data), store).collect()}
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)

    added = {r.path: r for r in append_images(spark, str(folder), store).collect()}
    assert added.keys() == pictures.keys() - before.keys()
    for path, row in added.items():
        want = im.resize_bilinear(pictures[path])
        assert np.abs(np.frombuffer(row.pixels, np.uint8).reshape(48, 48, 3) - want).max() <= 1
    ids = {r.label: r.label_id for r in added.values()}
    assert ids == {"b": 0, "a new": 2, "new + é": 3, None: None}
    splits = Counter(r.split for r in added.values())
    assert (splits["test"], splits["valid"]) == (1, 2)  # 15% of 11 labeled photos, rounded up
    rejects = {r.path: r.reason for r in spark.read.parquet(f"{store}/rejects").collect()}
    assert rejects == {"images/train/b/bad.png": "corrupt", "images/test/x.png": "file_name", "images/train/b/empty.png": "corrupt",
                       "images/train/b/cut.png": "corrupt"}
    now = {r.path: r for r in images.read_tensors(spark, store).collect()}
    assert now == before | added
    assert append_images(spark, str(folder), store).count() == 0
    assert images.read_tensors(spark, store).count() == len(now) and spark.read.parquet(f"{store}/rejects").count() == 4


def test_new_labels_without_an_index(spark):
    index = spark.createDataFrame([], "label string, label_id int")
    labels = spark.createDataFrame([("b",), ("a",), ("b",)], "label string")
    assert sorted(map(tuple, extended_labels(index, labels).collect())) == [("a", 0, 2), ("b", 1, 2)]
    assert extended_labels(index, labels.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 100, 4097])
def test_shuffles_are_permutations(n):
    orders = [im.shuffled(np.arange(n), np.full(n, key), n) for key in (5, -7)]
    assert all((np.sort(o) == np.arange(n)).all() for o in orders)
    if n > 50:
        assert (orders[0] != orders[1]).mean() > 0.9 and abs(np.corrcoef(np.arange(n), orders[0])[0, 1]) < 0.35
        assert (im.shuffled(np.array([7, 3]), np.array([5, 5]), n) == orders[0][[7, 3]]).all()


def test_positions_of_a_shuffle_are_even():
    first = np.array([im.shuffled(np.array([3]), np.array([key]), 10)[0] for key in range(5000)])
    assert np.abs(np.bincount(first, minlength=10) - 500).max() < 110  # five standard deviations


def test_text_of_model_scores(spark):
    def scores(ids):
        return [[1.0 if i == k else 0.0 for i in range(42)] for k in ids]
    rows = [(1, scores([14, 4, 40, 5, 2, 6])), (2, scores([2, 5])), (3, scores([0, 1, 3, 41, 30, 39])), (4, []), (5, scores([4] * 60)),
            (6, [[0.0, 0.0, 0.0, 0.0, 2.0, 2.0]])]
    found = spark.createDataFrame(rows, "id int, scores array<array<float>>").select("id", translation.generated_text(F.col("scores")).alias("t")).collect()
    assert {r.id: r.t for r in found} == {1: "ka-b", 2: "", 3: "<PAD><BOS> 09", 4: "", 5: "a" * 50, 6: "a"}
