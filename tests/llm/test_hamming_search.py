import numpy as np
import pytest

from fleetlens.llm import hamming_search


@pytest.mark.parametrize("count, distinct", [(1, 1), (7, 7), (900, 900), (900, 12)])
def test_finds_what_comparing_all_codes_finds(spark, count, distinct):
    rng = np.random.default_rng(count + distinct)
    codes = rng.integers(-2**63, 2**63 - 1, distinct)[np.arange(count) % distinct]
    ids = rng.permutation(count)
    table = spark.createDataFrame([(int(i), int(code)) for i, code in zip(ids, codes)], "vec_id long, code long")
    found = {}
    for row in hamming_search.nearest_codes(table, table.filter("vec_id % 5 = 0"), k=6).collect():
        found.setdefault(row.query_id, []).append((row.distance, row.vec_id, row.rank))
    for i, code in zip(ids, codes):
        if i % 5 == 0:
            near = sorted(((code ^ other).view(np.uint64).item().bit_count(), j) for j, other in zip(ids, codes) if j != i)
            assert sorted(found.get(i, [])) == [(*pair, rank) for rank, pair in enumerate(near[:6], 1)]


def test_codes_of_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, -1.0]), (2, [2.0, 4.0, -2.0]), (3, [-1.0, -2.0, 1.0]), (4, None), (5, []), (6, [None, 1.0])]
    codes = dict(hamming_search.binary_codes(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect())
    assert set(codes) == {1, 2, 3, 6} and codes[1] == codes[2] == ~codes[3]
