"""Whitening of embeddings by an incremental eigendecomposition.

Each partition keeps the spectrum of what it has read: the eigenvalues and
eigenvectors of its scatter around its mean. A new vector changes the scatter by
one centred rank-one term, whose effect on the spectrum follows from the secular
equation. Spectra of partitions are combined in groups by the same updates, one for
each eigenvector and one for the distance between the means. Last, all vectors are
projected on the combined eigenvectors once, and the small matrix of their products
(the Rayleigh-Ritz step) brings these to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import stored

EPS = np.finfo(float).eps
#: Entries are counted in steps up to this size, so that sums stay exact.
LARGEST = 1 << 31


def secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of ``diag(poles) + z z'``, and each pole's distance from each of them.

    ``poles`` rise strictly and no ``z`` is zero, so one root lies behind each
    pole. A root is held as its distance from the nearer pole, which keeps close
    roots precise, and found by fitting one pole on either side of it.
    """
    squares, upper = z * z, np.append(poles[1:], poles[-1] + z @ z)
    middle = (upper - poles) / 2
    left = 1 + (squares / (poles - (poles + middle)[:, None])).sum(axis=1) >= 0
    last = np.arange(len(poles)) == len(poles) - 1
    origin = np.where(left | last, poles, upper)
    low, high = np.where(left, 0.0, np.where(last, middle, -middle)), np.where(left, middle, np.where(last, 2 * middle, 0.0))
    from_origin, below = poles - origin[:, None], np.tri(len(poles), dtype=bool)
    before, behind = poles - origin, upper - origin
    x = (low + high) / 2
    for _ in range(60):
        inverse = 1 / (from_origin - x[:, None])
        f, slopes = 1 + inverse @ squares, inverse * inverse
        slope = slopes @ squares
        # a sum cannot be told from zero within the rounding of its terms and of the root
        found = np.abs(f) <= 8 * EPS * (1 + np.abs(inverse) @ squares + np.abs(x) * slope)
        if found.all():
            break
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        slope_below = (slopes * below) @ squares
        to_left, to_right = before - x, behind - x
        a = (to_left + to_right) * f - to_left * to_right * slope
        b, c = to_left * to_right * f, f - to_left * slope_below - to_right * (slope - slope_below)
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            moved = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        x = np.where(found, x, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return origin + x, from_origin - x[:, None]


@dataclass
class Spectrum:
    """Count, mean, and eigenvalues in rising order with eigenvectors of the scatter around the mean."""

    mean: np.ndarray
    count: int = 0
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray | None = None

    def add_direction(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the vector's product with itself to the scatter."""
        values, vectors = self.values, self.vectors if self.vectors is not None else np.zeros((len(vector), 0))
        vector = vector * np.sqrt(weight)
        z, length = vector @ vectors, np.linalg.norm(vector)
        if len(values) < len(vector):  # a part outside all directions so far is one more, with eigenvalue zero
            rest = vector - vectors @ z
            rest -= vectors @ (rest @ vectors)
            if (outside := np.linalg.norm(rest)) > 64 * EPS * length:
                values, z = np.r_[0.0, values], np.r_[outside, z]
                vectors = np.column_stack([rest / outside, vectors])
        tiny = 8 * EPS * max(values.max(initial=0.0), length**2)
        # deflation: of equal eigenvalues one takes part, and directions that the vector hardly touches stay
        for i in np.flatnonzero(np.diff(values) <= tiny).tolist():
            if both := float(np.hypot(z[i], z[i + 1])):
                c, s = z[i + 1] / both, z[i] / both
                vectors[:, i:i + 2] = vectors[:, i:i + 2] @ np.array([[c, s], [-s, c]])
                z[i:i + 2] = 0.0, both
        active = np.flatnonzero(np.abs(z) * length > tiny)
        if len(active):
            poles = values[active]
            roots, distance = secular_roots(poles, z[active])
            # the vector for which these roots are exact, so that the eigenvectors are orthogonal
            gaps = poles[:, None] - poles
            np.fill_diagonal(gaps, 1.0)
            exact = np.copysign(np.sqrt(np.abs(distance / gaps).prod(axis=0)), z[active])
            turned = exact / distance
            turned /= np.linalg.norm(turned, axis=1)[:, None]
            values = values.copy()
            values[active] = roots
            vectors[:, active] = vectors[:, active] @ turned.T
            if (np.diff(values) < 0).any():
                order = np.argsort(values)
                values, vectors = values[order], vectors[:, order]
        self.values, self.vectors = values, vectors

    def observe(self, mean: np.ndarray, count: int = 1) -> None:
        """Take in a vector that occurs ``count`` times, or the mean of so many."""
        apart, total = mean - self.mean, self.count + count
        if self.count and apart.any():
            self.add_direction(apart, self.count / total * count)
        self.mean, self.count = self.mean + apart * (count / total), total

    def combine(self, other: Spectrum) -> None:
        """Take in all that another spectrum has read."""
        self.observe(other.mean, other.count)
        for value, vector in zip(other.values, other.vectors.T if other.vectors is not None else (), strict=True):
            if value > 0:
                self.add_direction(vector, value)


SPECTRUM = "number long, count long, sums array<long>, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def _spectrum_row(number: int, spectrum: Spectrum, sums: np.ndarray) -> pa.RecordBatch:
    vectors = spectrum.vectors if spectrum.vectors is not None else np.zeros(0)
    columns = [number], [spectrum.count], [sums], [spectrum.mean], [spectrum.values], [vectors.ravel()]
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), *(pa.list_(pa.float64()),) * 3)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["number", "count", "sums", "mean", "eigenvalues", "eigenvectors"])


def _read_spectrum(row: dict) -> Spectrum:
    mean, values = np.array(row["mean"]), np.array(row["eigenvalues"])
    return Spectrum(mean, row["count"], values, np.array(row["eigenvectors"], float).reshape(len(mean), len(values)))


def _combined(rows: pa.Table) -> pa.Table:
    first, *others = rows.sort_by("number").to_pylist()
    spectrum, sums = _read_spectrum(first), np.array(first["sums"])
    for row in others:
        spectrum.combine(_read_spectrum(row))
        sums = sums + np.array(row["sums"])
    return pa.Table.from_batches([_spectrum_row(first["number"] // MERGED, spectrum, sums)])


#: Spectra that one task combines.
MERGED = 32


class _Steps:
    """Reads usable vectors of one size in whole steps of ``1 / scale``, moved up by ``offset``."""

    def __init__(self, size: int, scale: float, offset: int) -> None:
        self.size, self.scale, self.offset = size, scale, offset

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The rows that are usable, and their vectors."""
        rows = np.flatnonzero(np.array(column.value_lengths().fill_null(-1)) == self.size)
        entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, self.size)
        usable = np.isfinite(entries).all(axis=1)
        steps = np.clip(np.floor(entries[usable] * self.scale), -LARGEST, LARGEST)
        return rows[usable], steps.astype("i8") + self.offset


def _spectra(steps: _Steps):
    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, sums = Spectrum(np.zeros(steps.size)), np.zeros(steps.size, "i8")
        for batch in batches:
            _, vectors = steps(batch.column(0))
            sums += vectors.sum(axis=0)
            for vector, copies in zip(*np.unique(vectors, axis=0, return_counts=True), strict=True):
                spectrum.observe(vector.astype(float), int(copies))
        if spectrum.count:
            yield _spectrum_row(TaskContext.get().partitionId(), spectrum, sums)
    return spectra


def _centred(vectors: np.ndarray, sums: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``count`` times the vectors' distance from the mean, in whole numbers, and the distance itself."""
    scaled = vectors * count - sums
    return scaled, scaled / count


def _products(steps: _Steps, sums: np.ndarray, count: int, basis: np.ndarray):
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            along = _centred(steps(batch.column(0))[1], sums, count)[1] @ basis
            total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])
    return products


def _covariance(vectors: DataFrame, steps: _Steps, sums: np.ndarray, count: int, basis: np.ndarray) -> np.ndarray:
    """The covariance of all vectors along the columns of ``basis``."""
    parts = vectors.mapInArrow(_products(steps, sums, count, basis), "products array<double>")
    cells = parts.select(F.posexplode("products").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    return np.array([r.x for r in cells]).reshape(basis.shape[1], -1) / count


WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def whiten(vectors: DataFrame, *, components: int = 8, scale: float = 1024.0, offset: int = 100_000) -> DataFrame:
    """Project vectors on their widest principal components, each scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Entries are first rounded down to whole steps of ``1 / scale`` and moved up by
    ``offset``, so that sums are exact in any order. The result has a row for each
    usable vector and component, numbered from 1 by falling variance: ``n`` (the
    number of usable vectors), ``deviation`` (the squared distance from the mean,
    times ``n`` squared, exact), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error`` (how far the covariance of ``whitened``
    is from the identity, at most).

    Vectors that are null or hold null or non-finite entries are left out, and so
    are those of another length than most; of equally frequent lengths the larger
    counts. Entries of over 2**31 steps count as 2**31. Repeated rows count
    repeatedly, and a null ``vec_id`` stays null. Directions without variance are
    no components, so equal vectors, or a single one, give no rows.
    """
    rows = vectors.select("embedding", "vec_id")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    size = (rows.filter(usable).groupBy(F.size("embedding").alias("size")).count().filter("size > 0")
            .orderBy(F.desc("count"), F.desc("size")).first())
    nothing = vectors.sparkSession.createDataFrame([], WHITENED)
    if size is None:
        return nothing
    steps = _Steps(size[0], scale, offset)
    column = rows.select("embedding")
    spectra = stored(column.mapInArrow(_spectra(steps), SPECTRUM), "spectra")
    left = spectra.agg(F.max("number")).first()[0] + 1
    while True:
        spectra = stored(spectra.groupBy(F.floor(F.col("number") / MERGED)).applyInArrow(_combined, SPECTRUM), "combined")
        left = -(-left // MERGED)
        if left == 1:
            break
    row = spectra.first().asDict()
    found, sums, count = _read_spectrum(row), np.array(row["sums"]), row["count"]
    if not len(found.values):
        return nothing
    basis = np.linalg.qr(found.vectors)[0]
    values, turned = np.linalg.eigh(_covariance(column, steps, sums, count, basis))
    wide = np.flatnonzero(values > 1e-12 * values.sum())[::-1][:components]
    projection = basis @ turned[:, wide] / np.sqrt(values[wide])
    explained = values[wide] / values.sum()
    error = float(np.abs(_covariance(column, steps, sums, count, projection) - np.eye(len(wide))).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, entries = steps(batch.column(0))
            scaled, centred = _centred(entries, sums, count)
            exact = np.abs(scaled).max(initial=0) < 2**31 / np.sqrt(steps.size)
            deviations = ((scaled if exact else scaled.astype(object)) ** 2).sum(axis=1)
            times = len(wide)
            yield pa.RecordBatch.from_arrays([
                batch.column(1).take(pa.array(np.repeat(own, times))), pa.array(np.tile(np.arange(1, times + 1, dtype="i4"), len(own))),
                pa.array(np.full(len(own) * times, count)),
                pa.array([Decimal(int(x)) for x in deviations], pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(own)), times))),
                pa.array((centred @ projection).ravel()), pa.array(np.tile(explained, len(own))), pa.array(np.full(len(own) * times, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.mapInArrow(whitened, WHITENED)
