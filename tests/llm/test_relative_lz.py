from fleetlens.llm.relative_lz import remove_repeated_passages
from tests.llm.conftest import WORD


def kept_words(rows, window=50):
    words = {doc_id: WORD.findall(text or "") for doc_id, text in rows}
    first = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - window + 1):
            first.setdefault(tuple(words[doc_id][i:i + window]), doc_id)
    kept = {}
    for doc_id, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept[doc_id] = [word for i, word in enumerate(own) if i not in gone]
    return words, kept


def test_same_words_go_as_by_comparing_all_windows(odd_docs, odd_rows):
    words, kept = kept_words([row[:2] for row in odd_rows])
    rows = remove_repeated_passages(odd_docs, others=("source", "count")).collect()
    assert len(rows) == len(odd_rows) and any(row.n_removed for row in rows)
    source_of = {row[0]: row[3] for row in odd_rows}
    for row in rows:
        assert WORD.findall(row.text) == kept[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words[row.doc_id]), len(words[row.doc_id]) - len(kept[row.doc_id]))
        assert (row.source, row["count"]) == (source_of[row.doc_id], "clash")


def test_white_space_around_a_cut_stays(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(1, passage), (2, f"\n keep\t{passage}\n\nthis  too "), (3, f"{passage} x"), (4, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {row.doc_id: row.text for row in remove_repeated_passages(docs).collect()}
    assert left == {1: passage, 2: "\n keep\tthis  too ", 3: "x", 4: ""}


def test_no_documents(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
