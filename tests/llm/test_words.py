import pyarrow as pa

from fleetlens.llm.words import slices, words_of
from tests.llm.conftest import WORD, lowered, some_texts


def test_words_and_their_hashes():
    texts = ["", " a b\ta  B ", "a", "b a\x0b", " ", "xa b", "\x1fa", *(text or "" for text in some_texts(20))]
    column = pa.array(["skipped", *texts]).slice(1)
    words = words_of(column, lower=True)
    hashes = words.hashes()
    meaning = {}
    for i, text in enumerate(texts):
        own = slice(words.first[i], words.first[i + 1])
        found = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[own], words.ends[own])]
        assert found == WORD.findall(lowered(text))
        for word, value in zip(found, hashes[own]):
            assert meaning.setdefault(word, value) == value
    assert len(set(meaning.values())) == len(meaning)


def test_slices_cover_a_column_once():
    column = pa.array(["aaaa", "", "bb", "c" * 50, "d"])
    parts = list(slices(column, 6))
    assert [i for a, b in parts for i in range(a, b)] == list(range(5)) and len(parts) > 1
    assert list(slices(column.slice(0, 0))) == []
