import zlib
from collections import defaultdict

from fleetlens.llm.sharding import longest_first, pack_into_shards


def test_longest_item_goes_to_least_loaded_shard():
    assert longest_first([(5, 0), (4, 1), (3, 2), (3, 3), (3, 4)], 2) == [0, 1, 1, 0, 1]


def test_shards_are_even_and_keep_copies_together(odd_docs, odd_rows):
    rows = pack_into_shards(odd_docs, shards=3).collect()
    text_of = {row[0]: row[1] or "" for row in odd_rows}
    shards, loads, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for row in rows:
        data = text_of[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        shards[data].add(row.shard)
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert len(rows) == len(odd_rows) and all(len(found) == 1 for found in shards.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sorted(loads) == [0, 1, 2]
    # The very long text fills one shard alone; the other two share the rest evenly.
    small = sorted(loads.values())[:2]
    assert small[1] - small[0] <= 0.05 * small[1]


def test_repeated_rows_and_no_rows(spark, no_docs):
    docs = spark.createDataFrame([(1, "same")] * 5, "doc_id long, text string")
    assert sorted(row.slot for row in pack_into_shards(docs).collect()) == [0, 1, 2, 3, 4]
    assert pack_into_shards(no_docs).count() == 0
