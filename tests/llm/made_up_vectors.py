"""Made-up vectors for the tests, odd rows included."""

import math

import numpy as np

SCHEMA = "vec_id long, vector array<float>, label int, vector_name string"


def odd_vectors(rows=400, width=16, equal=0):
    """Random vectors of two labels and none, ``equal`` more copies of one vector, and rows that hold no usable vector."""
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((rows, width)).astype(np.float32)
    vectors[rows // 2:] += 1
    vectors = [*vectors.tolist(), *([vectors[7].tolist()] * equal)]
    out = [(i, vector, [0, 1, None][i % 3], "x") for i, vector in enumerate(vectors)]
    spoilt = [None, [None] + [1.0] * (width - 1), [math.nan] + [1.0] * (width - 1), [-math.inf] + [1.0] * (width - 1)]
    return out + [(len(out) + i, vector, 0, "x") for i, vector in enumerate(spoilt)]


def usable(rows):
    """Ids and vectors (as doubles) of the rows that hold a usable vector, by id."""
    good = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return [r[0] for r in good], np.array([r[1] for r in good], float), [r[2] for r in good]
