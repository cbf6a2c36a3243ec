"""SentencePiece encoding that keeps each piece's place in the source bytes.

A text is first normalised as the model asks: at every position the longest
prefix known to the compiled character map is replaced.  Each normalised
byte remembers the source bytes it came from, so a piece, which is a run of
normalised bytes, leads back to a span of the original text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import list_column, slices
from fleetlens.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
# A worker remembers the pieces of this many words, and encodes so many at once.
KNOWN_WORDS = 400_000
WORDS_AT_ONCE = 20_000
# Ids and spans of so many bytes of text are held at once: they take many times the text's own memory.
BYTES_AT_ONCE = 1_000_000


def message_fields(message: bytes) -> dict[int, list]:
    """Values of a serialised protobuf message by field number."""
    fields: dict[int, list] = {}
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            value = varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            value = message[at:at + size]
            at += size
        fields.setdefault(tag >> 3, []).append(value)
    return fields


class CharacterMap:
    """The model's replacements: a double-array trie over UTF-8 bytes and a pool of texts."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.pool = compiled[4 + size:]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        found = None
        node = 0
        unit = self.units[0]
        for end in range(at, len(text)):
            node ^= (unit >> 10) << ((unit & 512) >> 6) ^ text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            if unit & 256:
                start = self.units[node ^ (unit >> 10) << ((unit & 512) >> 6)] & 0x7FFFFFFF
                found = end + 1 - at, self.pool[start:self.pool.index(b"\0", start)]
        return found


class Normaliser:
    """Normalised bytes of a text, and the source span of each of them."""

    def __init__(self, model: bytes):
        spec = message_fields(message_fields(model)[3][0])
        self.map = CharacterMap(spec.get(2, [b""])[0])
        self.dummy_prefix = bool(spec.get(3, [1])[0])
        self.trims_spaces = bool(spec.get(4, [1])[0])
        self.plain = not self.map.units and not self.trims_spaces and bool(spec.get(5, [1])[0])

    def replaced(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The text after the character map, with start and end of each byte's source."""
        if not self.map.units:
            at = np.arange(len(text) + 1)
            return text, at[:-1], at[1:]
        out, starts, ends = [], [], []
        at = 0
        while at < len(text):
            width = 1 if text[at] < 0xC0 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
            size, new = self.map.longest_prefix(text, at) or (width, text[at:at + width])
            out.append(new)
            starts += [at] * len(new)
            ends += [at + size] * len(new)
            at += size
        return b"".join(out), np.array(starts, int), np.array(ends, int)

    def aligned(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Normalised bytes and the source start and end of each byte."""
        new, starts, ends = self.replaced(text)
        codes = np.frombuffer(new, np.uint8)
        spaces = codes == 32
        if self.trims_spaces:
            keep = ~(spaces & np.append(True, spaces[:-1])[:len(spaces)])
            if len(codes) and keep.any() and spaces[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            codes, starts, ends, spaces = codes[keep], starts[keep], ends[keep], spaces[keep]
        if not len(codes):
            return b"", starts[:0], ends[:0]
        width = np.where(spaces, len(SPACE.encode()), 1)
        text_out = codes.tobytes().replace(b" ", SPACE.encode())
        starts, ends = np.repeat(starts, width), np.repeat(ends, width)
        if self.dummy_prefix:
            lead = np.full(len(SPACE.encode()), starts[0])
            return SPACE.encode() + text_out, np.append(lead, starts), np.append(lead, ends)
        return text_out, starts, ends


class Encoder:
    """Ids and source spans of texts under one model.

    When no piece of the model reaches from a word into the next, a word's
    pieces don't depend on its neighbours, and each word is encoded once.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.normaliser = Normaliser(model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.widths = np.array([1 if self.processor.is_byte(i) else len(name.encode())
                                for i, name in enumerate(names)])
        fallback = any(self.processor.is_byte(i) for i in range(len(names)))
        self.by_word = (self.normaliser.plain and self.normaliser.dummy_prefix and fallback
                        and not any(SPACE in name.lstrip(SPACE) for name in names))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.first = np.zeros(1, np.int64)  # of each known word's ids

    def learn(self, words: list[str]) -> np.ndarray:
        """Numbers of the words, after encoding those not yet known."""
        if len(self.known) + len(words) > KNOWN_WORDS:
            self.forget()
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        ids, sizes = [self.ids], [np.diff(self.first)]
        for start in range(0, len(new), WORDS_AT_ONCE):
            coded = self.processor.encode(new[start:start + WORDS_AT_ONCE], num_threads=1)
            sizes.append(np.fromiter(map(len, coded), np.int64, len(coded)))
            ids.append(np.fromiter(chain.from_iterable(coded), np.int32, sizes[-1].sum()))
        self.ids = np.concatenate(ids)
        self.first = np.cumsum(np.append(0, np.concatenate(sizes)))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Ids of each text, equal to the library's own ``encode(text)``."""
        # Where single spaces part all words, each takes the space before it, and the dummy
        # prefix stands for that of the first.
        by_word = np.zeros(len(texts), bool)
        if self.by_word:
            spaced = pc.match_substring_regex(texts, "^$|^ |  | $")
            by_word = ~spaced.to_numpy(zero_copy_only=False)
        out: list[np.ndarray] = [np.empty(0, np.int32)] * len(texts)
        whole = np.flatnonzero(~by_word)
        for i, ids in zip(whole, self.processor.encode(texts.take(pa.array(whole)).to_pylist(), num_threads=1)):
            out[i] = np.array(ids, np.int32)
        if by_word.any():
            words = pc.split_pattern(texts.filter(pa.array(by_word)), " ")
            coded = words.flatten().dictionary_encode()
            at = self.learn(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            sizes = self.first[at + 1] - self.first[at]
            ends = np.cumsum(sizes)
            ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[at] - ends + sizes, sizes)]
            last_words = words.offsets.to_numpy()[1:] - 1
            for i, own in zip(np.flatnonzero(by_word), np.split(ids, ends[last_words][:-1])):
                out[i] = own
        return out

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each piece in the text's UTF-8 bytes."""
        normal, starts, ends = self.normaliser.aligned(text.encode())
        widths = self.widths[ids]
        if widths.sum() != len(normal):  # an unknown piece stands for whatever text it met
            widths = np.array([1 if self.processor.is_byte(int(i)) else len(p.encode()) for i, p in
                               zip(ids, self.processor.encode(text, out_type=str))], int)
        last = np.cumsum(widths)
        return starts[last - widths].astype(np.int32), ends[last - 1].astype(np.int32)


def model_path(spark: SparkSession, path: str) -> str:
    """Hand the model file to all executors; returns its name among their files."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Ids of every document's pieces, each piece's span in the source, and the way back.

    Returns doc_id, ids, starts, ends and decoded, the text that the library
    decodes from the ids.  Spans count the UTF-8 bytes of ``text``, and an
    inserted prefix has an empty span at the start.  A null
    or empty text has no pieces.  Repeated rows are each encoded; other
    columns are ignored.
    """
    name = model_path(docs.sparkSession, model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            encoder = Encoder(file.read())
        for batch in batches:
            texts = batch.column("text")
            for start, end in slices(texts, BYTES_AT_ONCE):
                part = texts.slice(start, end - start)
                ids = encoder.encode(part)
                spans = [encoder.spans(text.as_py(), own) for text, own in zip(part, ids)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), list_column(ids, np.int32),
                     list_column([s for s, _ in spans], np.int32), list_column([e for _, e in spans], np.int32),
                     pa.array([encoder.processor.decode(own.tolist()) for own in ids], pa.string())],
                    names=["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encoded, "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string")


def documents_as_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them.

    ``source_bytes`` is the length of the source text that the pieces' spans
    cover.  ``model_file`` defaults to a model in the folder TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    coded = encode_documents(read_table(spark, data_dir, "documents"), model_file)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("source_bytes"))
