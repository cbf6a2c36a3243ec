import hashlib
import random
from collections import defaultdict

import pytest

from fleetlens.llm.common_lines import documents_without_common_lines, keep_lines, line_bitmaps

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string"


def lines_kept(rows, least_docs, least_length=1):
    """Each row's lines and kept lines, by counting every line's documents."""
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc_id, text or ""))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_length or len(holders[key(x)]) < least_docs]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def made_up_lines(seed=3, count=150):
    rng = random.Random(seed)
    menu = ["Home", "  home\t", "HOME\r", "Ünï Ä", "ünï ä", "x", "", "   ", "\xa0", "漢字", "About us " * 40]
    own = [f"line {i}" for i in range(120)]
    texts = ["\n".join(rng.choices(menu * 5 + own, k=rng.randint(1, 12))) for _ in range(count)]
    return [*enumerate(texts), (count, None), (count + 1, ""), (count + 2, "\n"), (count + 3, "Home\n" * 5000),
            (count + 4, texts[0]), (None, texts[1]), (None, "home"), (7, texts[7]), (7, texts[7])]


@pytest.mark.parametrize("least_docs, least_length, partitions", [(10, 1, 1), (3, 5, 40), (40, 1, 40)])
def test_kept_lines_equal_a_count_of_all_lines(spark, least_docs, least_length, partitions):
    rows = made_up_lines()
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA + ", line string").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps common lines spread over several ranges
    try:
        found = keep_lines(docs, line_bitmaps(docs, least_docs, least_length)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    expected = lines_kept(rows, least_docs, least_length)
    assert any(row[2] for row in expected)
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_no_documents(no_docs):
    assert keep_lines(no_docs, line_bitmaps(no_docs)).count() == 0


def test_table_of_documents(spark, tmp_path):
    rows = made_up_lines()
    spark.createDataFrame([(*row, "en") for row in rows], SCHEMA + ", lang string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(doc_id, lines, dropped, hashlib.sha256(text.encode()).hexdigest())
                for doc_id, lines, dropped, text in lines_kept(rows, 10)]
    found = documents_without_common_lines(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
