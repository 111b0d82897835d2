"""Token counts, ids and round trips of SentencePiece models, one marked word at a time.

When no piece of a BPE model holds a white-space marker after another character, or a line feed, merges never
cross the start of a marked word (a run of blanks and what follows it) or a line feed.  A text can then be cut
there, every distinct chunk segmented once, and the ids joined back by position, with the library's own result.
``ChunkModel`` refuses models for which this does not hold.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.tables import read
from eventledger.llm.text_arrays import map_texts, per_text

MODEL_FILE = "piece_bpe_32k.model"
#: Chunks that a Python worker remembers; the older half is forgotten when it is full.
CACHED_CHUNKS = 300_000
#: Longest chunk that is remembered, in bytes, so that the cache is bounded in memory too.
CACHED_BYTES = 64
#: Chunks in the broadcast table of frequent ones, and about how many documents it is drawn from.
FREQUENT_CHUNKS = 1 << 16
FREQUENT_DOCUMENTS = 2000
TOKEN_LIMIT = 4096

_CUT = b"\xff"  # never part of UTF-8


def model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def split_chunks(texts: pa.Array) -> pa.ListArray:
    """The chunks of every text as bytes, white-space markers written as blanks, the leading marker included."""
    raw = texts.cast(pa.string()).cast(pa.binary())
    marked = pc.replace_substring(raw, "▁".encode(), b" ")
    cut = pc.replace_substring(pc.replace_substring(marked, b" ", _CUT + b" "), b"\n", _CUT + b"\n")
    cut = pc.if_else(pc.equal(pc.binary_length(cut), 0), cut, pc.binary_join_element_wise(b" ", cut, b""))
    run = b" " + _CUT + b" "
    while pc.any(pc.match_substring(cut, run)).as_py():  # blanks of one run stay together
        cut = pc.replace_substring(cut, run, b"  ")
    return pc.split_pattern(cut, _CUT)


class Cache:
    """A dictionary of bounded size with two generations; what is used moves to the younger one."""

    def __init__(self, size: int = CACHED_CHUNKS):
        self.half, self.young, self.old = size // 2, {}, {}

    def get(self, keys: list[bytes], make: Callable[[list[bytes]], list]) -> list:
        young, old = self.young, self.old
        found = [young.get(k) for k in keys]
        missing = []
        for i, value in enumerate(found):
            if value is None:
                value = found[i] = old.get(keys[i])
                if value is None:
                    missing.append(i)
                elif len(young) < self.half:
                    young[keys[i]] = value
        for i, value in zip(missing, make([keys[i] for i in missing]) if missing else [], strict=True):
            found[i] = value
            if len(keys[i]) <= CACHED_BYTES:
                if len(self.young) >= self.half:
                    self.old, self.young = self.young, {}
                self.young[keys[i]] = value
        return found


class ChunkModel:
    """A SentencePiece model that segments chunks instead of texts."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        if any(re.search("[^▁]▁|\n", p) for p in pieces) or self.library.encode("a  b ", out_type=str)[0][0] != "▁":
            raise ValueError("pieces of this model cross white-space markers, so texts can't be cut there")
        self.lengths, self.written = Cache(), Cache()

    def encode(self, chunks: list[bytes]) -> list[list[int]]:
        """Ids of each chunk; the library adds a leading marker, which is taken off again."""
        texts = [c.decode("utf-8", "replace") for c in chunks]
        ids = self.library.encode([t[1:] if t[:1] == " " and len(t) > 1 else t for t in texts], num_threads=1)
        for i, t in enumerate(texts):
            if t[:1] != " ":
                ids[i] = ids[i][1:]
            elif len(t) == 1:
                ids[i] = self.library.encode("\n", num_threads=1)[:1]
        return ids

    def count(self, chunks: list[bytes]) -> list[int]:
        return self.lengths.get(chunks, lambda new: [len(x) for x in self.encode(new)])

    def write(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk in decimal, joined by commas."""
        return self.written.get(chunks, lambda new: [",".join(map(str, x)).encode() for x in self.encode(new)])


@lru_cache(maxsize=2)
def chunk_model(model: bytes) -> ChunkModel:
    return ChunkModel(model)


def frequent_lengths(documents: DataFrame, text: str, model: bytes) -> tuple[pa.Array, np.ndarray]:
    """Frequent chunks with their token counts, from a few documents; they only save time, not decide results."""
    share = min(1.0, FREQUENT_DOCUMENTS / max(1, documents.count()))
    texts = documents.where(F.length(text) < 20_000).select(text).sample(share, seed=5).toArrow().column(0).combine_chunks()
    counts = pc.value_counts(pc.list_flatten(split_chunks(texts.drop_null())))
    best = counts.take(pc.sort_indices(counts.field("counts"), sort_keys=[("", "descending")])[:FREQUENT_CHUNKS])
    chunks = best.field("values")
    return chunks, np.array(ChunkModel(model).count(chunks.to_pylist()), np.int32)


def count_tokens(documents: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every document, with no shuffle.

    Two tiers give the length of a chunk: a broadcast table of frequent chunks, then the worker's cache, which
    encodes what it misses.  A null or empty text has no tokens; columns named like a result are replaced.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((model, *frequent_lengths(documents, text, model)))

    def measure(texts: pa.Array) -> dict[str, object]:
        raw, frequent, lengths = shared.value
        parts = split_chunks(texts)
        chunks = parts.flatten()
        at = pc.index_in(chunks, value_set=frequent)
        missed = np.asarray(at.is_null())
        counts = lengths[np.asarray(at.fill_null(0))] if len(lengths) else np.zeros(len(chunks), np.int32)
        if missed.any():
            rare = chunks.filter(pa.array(missed)).dictionary_encode()
            own = np.array(chunk_model(raw).count(rare.dictionary.to_pylist()), np.int32)
            counts[missed] = own[np.asarray(rare.indices)]
        total = per_text(counts, np.asarray(parts.offsets).astype(np.int64) - parts.offsets[0].as_py())
        return {"n_bytes": pc.binary_length(texts).cast(pa.int64()), "n_tokens": total}

    counted = map_texts(documents, text, measure, "n_bytes long, n_tokens long", keep)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encode_texts(documents: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None, ids: bool = True) -> DataFrame:
    """Add each document's token count, ids, decoded text and the digests of both.

    Each distinct chunk of a slice of texts is segmented once, and its ids are joined back by position.  ``ids``
    false leaves out the columns ``token_ids`` and ``decoded``.  A null or empty text gives no ids and an empty text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def segment(texts: pa.Array) -> dict[str, object]:
        own = chunk_model(shared.value)
        parts = split_chunks(texts)
        table = parts.flatten().dictionary_encode()
        written = pa.array(own.write(table.dictionary.to_pylist()), pa.binary()).take(table.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(parts.offsets, parts.offsets[0]), written), b",").to_pylist()
        numbers = [np.fromstring(x, np.int32, sep=",").tolist() if x else [] for x in joined]
        decoded = own.library.decode(numbers, num_threads=1) if numbers else []
        out = {
            "n_tokens": [len(x) for x in numbers],
            "ids_sha256": [hashlib.sha256(x).hexdigest() for x in joined],
            "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded],
        }
        return out | ({"token_ids": pa.array(numbers, pa.list_(pa.int32())), "decoded": decoded} if ids else {})

    extra = ", token_ids array<int>, decoded string" if ids else ""
    return map_texts(documents, text, segment, "n_tokens long, ids_sha256 string, decoded_sha256 string" + extra, keep)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to budget training and to find documents over the context length."""
    return count_tokens(read(spark, folder, "documents"), model_bytes(model_path()), keep=["doc_id"])


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, to prove a lossless encoding."""
    return encode_texts(read(spark, folder, "documents"), model_bytes(model_path()), keep=["doc_id"], ids=False)
