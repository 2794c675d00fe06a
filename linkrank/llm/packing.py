"""Packing of documents into fixed token windows, related texts together.

Documents are tokenised once and stored, then sorted over the whole corpus by
their most telling tokens, so that texts on one subject become neighbours
wherever they were stored. Every task packs its part of that order shard by
shard: it builds a BM25 inverted index over the shard's texts,
takes the longest unused text as a seed, and fills the seed's window with the
unused texts that score highest for the seed's most telling tokens. The last
text is cut where the window is full and its rest stays in the pool, so only
a task's final window can need padding. Document frequencies for BM25 come
from the whole corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import compress, pairwise
from struct import pack as pack_struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import RecentlyUsed, load, small_steps, stored, text_column, worker_cache
from linkrank.llm.words import raw_bytes

WINDOW = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Tokens that one inverted index covers, and tokens of a seed that are looked up.
SHARD_TOKENS = 1_000_000
QUERY_TOKENS = 16
# Most telling tokens that say where a text is sorted.
SUBJECT_TOKENS = 3
# Chunks of text whose ids a worker remembers.
REMEMBERED = 600_000
# A token of letters ends where an ASCII sign follows, so these can be cut apart.
LETTER_AND_SIGN = r"(\pL)([!-/:-@\[-`{-~])"
# Words that the tokenizer's own rules neither change nor cut.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
# Words joined to one text for the tokenizer.
JOINED_WORDS = 1000

K1, B = 1.2, 0.75


class ChunkTokenizer:
    """A tokenizer that remembers the ids of text between spaces.

    This tokenizer ignores white space and no token spans it, so a text's ids
    are those of its chunks in a row. Lower-casing first is part of the
    tokenizer's own rules and makes more chunks alike. Texts that may hold a
    special token are encoded as they are, since those are matched by case.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content[:2].lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = RecentlyUsed(REMEMBERED)
        # The same vocabulary and merges without the rules that leave plain words as they are.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary, suffix = self.words.get_vocab(), self.words.model.end_of_word_suffix
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack_struct(f"<{len(ids)}I", *ids) for ids in (f.ids for f in found)]

    def plain_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, from joined words cut where a token closes one."""
        for first in range(0, len(words), JOINED_WORDS):
            joined = " ".join(words[first:first + JOINED_WORDS])
            ids = np.array(self.words.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.closes_word[ids]) + 4).tolist()
            data = ids.tobytes()
            yield from (data[a:b] for a, b in pairwise([0, *ends]))

    def new_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk: plain words together, all others by the tokenizer's full rules."""
        is_word = [PLAIN_WORD.fullmatch(c) is not None for c in chunks]
        words = self.plain_words(list(compress(chunks, is_word)))
        others = iter(self.plain([c for c, w in zip(chunks, is_word, strict=True) if not w]))
        return [next(words if w else others) for w in is_word]

    def encode(self, texts: list[str]) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        # The tokenizer lower-cases letter by letter: a final capital sigma is no special case.
        lower = [t.replace("Σ", "σ").lower().replace("\n", " ") for t in texts]
        whole = [any(s in t for s in self.special) for t in lower]
        # Only distinct chunks become Python strings; Arrow puts the texts together again.
        cut = pa.array(["" if w else t for t, w in zip(lower, whole, strict=True)], pa.string())
        chunks = pc.split_pattern(pc.replace_substring_regex(cut, LETTER_AND_SIGN, r"\1 \2"), " ")
        named = chunks.values.dictionary_encode()
        # One long string is read faster than many short ones.
        distinct = pa.ListArray.from_arrays(pa.array([0, len(named.dictionary)], pa.int32()), named.dictionary)
        distinct = pc.binary_join(distinct, " ")[0].as_py().split(" ")
        found = list(map(self.known.get, distinct))
        self.known.prepare([c for c, f in zip(distinct, found, strict=True) if f is None], self.new_chunks)
        found = [self.known[c] if f is None else f for c, f in zip(distinct, found, strict=True)]
        data, offsets = raw_bytes(pa.array(found, pa.binary()).take(named.indices))
        offsets = offsets[chunks.offsets.to_numpy()].astype(np.int32)
        ids = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return pc.replace_with_mask(ids, pa.array(whole, pa.bool_()), pa.array(self.plain(list(compress(texts, whole))), pa.binary()))


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids) for `docs` (doc_id, text): 32-bit ids, closed by `end_id`; a null text has only that."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_cache("chunk_tokenizer", lambda: ChunkTokenizer(tokenizer_path))
        for batch in small_steps(batches, "text"):
            ids = tokenizer.encode(text_column(batch, "text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_join_element_wise(ids, end, b"")], ["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary")


def token_counts(tokens: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, token, times) for the distinct tokens of texts of these sizes, in order of text and token."""
    # One sort brings repeats of a token in a text together.
    pairs = np.repeat(np.arange(len(size), dtype=np.uint64) << np.uint64(32), size) | tokens
    pairs.sort()
    new = np.ones(len(pairs), bool)
    np.not_equal(pairs[1:], pairs[:-1], out=new[1:])
    first = np.flatnonzero(new)
    pairs = pairs[first]
    return (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32).astype(np.int64), np.diff(first, append=len(new))


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """In how many documents each token id occurs; one number an id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for step in small_steps(batches, "ids"):
            data, offsets = raw_bytes(step.column(0))
            found = np.bincount(token_counts(data.view("<u4"), np.diff(offsets) // 4)[1], minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "docs"])

    rows = (tokens.select("ids").mapInArrow(count, "token bigint, docs bigint")
            .groupBy("token").agg(F.sum("docs").alias("docs")).toArrow())
    out = np.zeros(max([0, *rows["token"].to_pylist()]) + 1, np.int64)
    out[rows["token"].to_numpy()] = rows["docs"].to_numpy()
    return out


def gather_related(tokens: DataFrame, frequencies: np.ndarray, idf: np.ndarray) -> DataFrame:
    """(doc_id, ids) in ranges sorted by each text's most telling tokens, the strongest first.

    Tokens of a single document lead to no other and don't count. A hash of the
    id comes last in the order, so a common subject spreads over several tasks.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(np.where(frequencies > 1, idf, 0))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, "ids"):
            data, offsets = raw_bytes(batch.column(1))
            text, token, times = token_counts(data.view("<u4"), np.diff(offsets) // 4)
            weight = -shared.value[token] * times / (times + K1)
            # Big-endian bytes sort like the numbers.
            token = token.astype(">u4")
            subjects = [token[a:b][np.argsort(weight[a:b], kind="stable")[:SUBJECT_TOKENS]].tobytes()
                        for a, b in pairwise(np.searchsorted(text, np.arange(batch.num_rows + 1)).tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(subjects, pa.binary())], ["doc_id", "ids", "subject"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    order = ["subject", F.xxhash64("doc_id")]
    return (tokens.select("doc_id", "ids").mapInArrow(describe, f"doc_id {id_type}, ids binary, subject binary")
            .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids"))


class Shard:
    """Texts of one shard, their BM25 index, and what is still unused of each."""

    def __init__(self, texts: list[np.ndarray], begin: list[int], idf: np.ndarray):
        self.begin = np.array(begin)
        self.end = np.array([len(t) for t in texts])
        size = self.end - self.begin
        left = np.concatenate([t[b:] for t, b in zip(texts, begin, strict=True)])
        self.owner, self.token, times = token_counts(left, size)
        relative = size[self.owner] / max(1, size.mean())
        self.weight = idf[self.token] * times * (K1 + 1) / (times + K1 * (1 - B + B * relative))
        self.of_text = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        # Sorting the places along with their tokens is faster than a stable argsort.
        self.by_token = np.sort(self.token << 32 | np.arange(len(self.token))) & 0xFFFFFFFF
        self.of_token = np.searchsorted(self.token[self.by_token], np.arange(len(idf) + 1))
        self.next = 0
        self.order = np.argsort(-size, kind="stable")

    def seed(self) -> int:
        """The longest text that nothing was taken from, or else any that is left."""
        while self.begin[self.order[self.next]] >= self.end[self.order[self.next]]:
            self.next += 1
        return int(self.order[self.next])

    def neighbours(self, seed: int) -> np.ndarray:
        """All unused texts, by BM25 score for the seed's most telling tokens."""
        own = slice(self.of_text[seed], self.of_text[seed + 1])
        weight, token = self.weight[own], self.token[own]
        if len(token) > QUERY_TOKENS:
            token = token[np.argpartition(-weight, QUERY_TOKENS)[:QUERY_TOKENS]]
        hits = np.concatenate([self.by_token[self.of_token[t]:self.of_token[t + 1]] for t in token])
        score = np.bincount(self.owner[hits], self.weight[hits], len(self.begin))
        free = np.flatnonzero(self.begin < self.end)
        return free[np.argsort(-score[free], kind="stable")]

    def fill(self, room: int) -> list[tuple[int, int, int]]:
        """One window as (text, start, length) pieces; marks them as used."""
        pieces = []
        seed = self.seed()
        queue = [seed] if self.end[seed] - self.begin[seed] >= room else [seed, *self.neighbours(seed)]
        for text in queue:
            length = int(min(room, self.end[text] - self.begin[text]))
            if length:
                pieces.append((int(text), int(self.begin[text]), length))
                self.begin[text] += length
                room -= length
            if not room:
                break
        return pieces


def pack(tokens: DataFrame, frequencies: np.ndarray, documents: int, window: int = WINDOW,
         shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of stored `tokens` (doc_id, ids) laid into windows.

    Each piece says where it lies in its document (start, length) and in its
    sequence (sequence_id, offset), with the CRC-32 of its ids. Rows that
    repeat a document are packed like any others. No window crosses two
    tasks; sequence ids count up within each task.
    """
    idf = np.log1p((documents - frequencies + 0.5) / (frequencies + 0.5))
    shared = tokens.sparkSession.sparkContext.broadcast(idf)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        ids, texts, begin, size = [], [], [], 0
        kinds = [None] + [pa.int64()] * (len(COLUMNS) - 1)

        def windows(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, ids, texts, begin, size
            shard, rows = Shard(texts, begin, shared.value), []
            while size >= window or last and size:
                at = 0
                for text, start, length in shard.fill(window):
                    crc = zlib.crc32(texts[text][start:start + length].tobytes())
                    rows.append((ids[text], start, length, crc, len(texts[text]), sequence, at))
                    at += length
                sequence += 1
                size -= at
            left = np.flatnonzero(shard.begin < shard.end)
            ids, texts, begin = [ids[i] for i in left], [texts[i] for i in left], [int(shard.begin[i]) for i in left]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], COLUMNS)

        for batch in batches:
            kinds[0] = batch.schema.types[0]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc)
                texts.append(np.frombuffer(text.as_py(), "<u4"))
                begin.append(0)
                size += len(texts[-1])
                if size >= shard_tokens:
                    yield from windows(last=False)
        if size:
            yield from windows(last=True)

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return gather_related(tokens, frequencies, idf).mapInArrow(
        fill, f"doc_id {id_type}, " + ", ".join(f"{c} bigint" for c in COLUMNS[1:]))


COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`docs` (doc_id, text) tokenised and packed; `tokenizer_dir` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokens = stored(tokenize(docs, os.path.join(folder, TOKENIZER_FILE)), "tokens")
    return pack(tokens, document_frequencies(tokens), tokens.count())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences."""
    return pack_documents(load(spark, tables_dir, "documents"))
