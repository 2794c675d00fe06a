"""Which tokens of two tokenizers cover the same text.

Both tokenizers encode every text. Offsets where tokens of both end cut a text
into groups, the smallest parts that both see whole. They are found by divide
and conquer: bisection looks for a common end near the middle, then each half is
treated alike; a stretch without one is a group. Two tokens are linked where
they share a byte, and links are counted over the whole corpus, which shows
what a token of one tokenizer usually corresponds to in the other.

Neither tokenizer lets a token cross the place between a visible character and
the space after it, so texts are aligned in such stretches, and a worker
remembers the stretches that it met lately.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.blocks import packed, packed_sorted, text_blocks, unpacked, unpacked_sorted
from linkrank.llm.common import RecentlyUsed, load, stored, text_column, worker_cache

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Stretches of text that a worker remembers.
REMEMBERED = 300_000

STRETCH = re.compile(r"(?<=\S)(?= +[^ ])")


def middle_cuts(a: np.ndarray, b: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, behind which tokens both sides end near its middle; 0 where only its last tokens do."""
    a0, a1, b0, b1 = parts
    cut_a, cut_b = np.zeros_like(a0), np.zeros_like(b0)
    middle, far = (a0 + a1 - 1) // 2, 0
    left = np.flatnonzero((a1 - a0 > 1) & (b1 - b0 > 1))
    while len(left):
        for i in (middle - far, middle + far):
            i = i[left]
            inside = (i >= a0[left]) & (i < a1[left] - 1)
            end = a[np.where(inside, i, 0)]
            j = np.searchsorted(b, end)
            shared = inside & (b[j] == end)
            cut_a[left[shared]], cut_b[left[shared]] = i[shared] + 1, j[shared] + 1
            left = left[~shared]
        far += 1
        left = left[(middle - far >= a0)[left] | (middle + far < a1 - 1)[left]]
    return cut_a, cut_b


def align(a: np.ndarray, b: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Groups of tokens that end at the offsets `a` and `b`, in order.

    The columns of `parts` are token ranges (a0, a1, b0, b1) that cover the
    same bytes, as do those of the result. All parts are divided side by side.
    """
    groups = []
    while parts.shape[1]:
        cut_a, cut_b = middle_cuts(a, b, parts)
        cut = cut_a > 0
        groups.append(parts[:, ~cut])
        a0, a1, b0, b1 = parts[:, cut]
        parts = np.concatenate([[a0, cut_a[cut], b0, cut_b[cut]], [cut_a[cut], a1, cut_b[cut], b1]], axis=1)
    groups = np.concatenate([*groups, parts], axis=1)
    return groups[:, np.argsort(groups[0])]


def byte_level_table() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else the next free one."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Encodes and aligns stretches of text that begin with a space."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_path)
        letters = byte_level_table()
        special = self.a.get_added_tokens_decoder()
        self.a_bytes = {i: entry.encode() if i in special else bytes(letters[c] for c in entry)
                        for entry, i in self.a.get_vocab().items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.a_size = np.array([len(self.a_bytes[i]) for i in range(len(self.a_bytes))])
        self.b_size = np.array([*map(len, self.b_bytes)])
        # Ids as text behind each sign that can stand before them.
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        self.text = [f"{sign}{i}" for sign in ",;\n|" for i in range(self.ids)]
        self.known = RecentlyUsed(REMEMBERED)

    def build(self, stretches: list[str]) -> list[tuple[str, bytes, int] | None]:
        """For each stretch its groups as text, its links and its number of a-tokens; None if tokens change it."""
        a = [x.ids for x in self.a.encode_batch_fast(stretches, add_special_tokens=False)]
        # This tokenizer adds the space itself.
        b = self.b.encode([s[1:] for s in stretches], num_threads=1)
        if all(b"".join(map(spelled.__getitem__, chain.from_iterable(ids))) == "".join(stretches).encode()
               for ids, spelled in ((a, self.a_bytes), (b, self.b_bytes))):
            return self.group(a, b)
        kept = [all(b"".join(map(spelled.__getitem__, ids)) == s.encode() for ids, spelled in ((x, self.a_bytes), (y, self.b_bytes)))
                for s, x, y in zip(stretches, a, b, strict=True)]
        groups = iter(self.group(list(compress(a, kept)), list(compress(b, kept))))
        return [next(groups) if k else None for k in kept]

    def group(self, a: list[list[int]], b: list[list[int]]) -> list[tuple[str, bytes, int]]:
        if not a:
            return []
        last_a, last_b = np.cumsum([*map(len, a)]), np.cumsum([*map(len, b)])
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        first_a, first_b = np.append(0, last_a[:-1]), np.append(0, last_b[:-1])
        a0, a1, b0, b1 = align(a_end, b_end, np.array([first_a, last_a, first_b, last_b]))
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[a0], sign_a[first_a], sign_b[b0] = 1, 2, 3
        # Every group lists its a-tokens, then its b-tokens.
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + np.repeat(b0, a1 - a0)] = a + sign_a * self.ids
        text[np.arange(len(b)) + np.repeat(a1, b1 - b0)] = b + sign_b * self.ids
        groups = "".join(map(self.text.__getitem__, text.tolist())).split("\n")[1:]
        # Between two neighbouring ends of either side, exactly one pair of tokens overlaps.
        ends = np.sort(np.concatenate([a_end, b_end]))
        ends = ends[np.diff(ends, prepend=0) > 0]
        links = (b[np.searchsorted(b_end, ends)] << 32 | a[np.searchsorted(a_end, ends)]).tobytes()
        cuts = [0, *(8 * np.searchsorted(ends, a_end[last_a - 1], "right")).tolist()]
        return [(g, links[lo:hi], n) for g, lo, hi, n in
                zip(groups, cuts[:-1], cuts[1:], (last_a - first_a).tolist(), strict=True)]

    def align(self, texts: list[str]) -> Iterator[tuple[str, np.ndarray, int]]:
        """Groups, links and number of a-tokens of each text; nothing where the tokens don't spell it."""
        stretches = [STRETCH.split(" " + t) if t else [] for t in texts]
        self.known.prepare(chain.from_iterable(stretches), self.build)
        for parts in stretches:
            parts = [*map(self.known.__getitem__, parts)]
            if not parts or None in parts:
                yield "", np.zeros(0, np.uint64), 0
            else:
                groups, links, count = zip(*parts, strict=True)
                yield ";".join(groups), np.frombuffer(b"".join(links), np.uint64), sum(count)


def align_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups of every text of `docs` under the tokenizers a (byte-level) and b (pieces).

    Returns one row per input row: doc_id, n_a, n_b, n_groups, n_links, groups
    (`a1,a2|b1;a3|b2,b3`: token ids in order), and, for `count_links`, its block
    of neighbouring rows with its distinct links and how often each occurs.
    Other columns are dropped. Null and empty texts, and texts that either
    tokenizer changes, have no tokens. An empty table gives an empty result.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "links", "times"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = worker_cache("tokenizer_pair", lambda: TokenizerPair(*paths))
        for block, steps in text_blocks(batches, "text"):
            for step in steps:
                rows = []
                for groups, links, n_a in pair.align(text_column(step, "text").to_pylist()):
                    n_groups = groups.count(";") + 1 if groups else 0
                    different, times = np.unique(links, return_counts=True)
                    # Every link but the last of a group ends one more token of either side.
                    rows.append((n_a, len(links) + n_groups - n_a, n_groups, len(links), groups, block,
                                 packed_sorted(different), packed(times.astype(np.uint32))))
                yield pa.RecordBatch.from_arrays([step.column(0), *map(pa.array, zip(*rows, strict=True))], names)

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(encode, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                     "groups string, block bigint, links binary, times binary")


def corpus_links(aligned: DataFrame) -> DataFrame:
    """(block, link, times): each block's distinct links, the b-token in the upper 32 bits of `link`."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for block in np.unique(blocks):
                rows = batch.filter(pa.array(blocks == block))
                links = np.concatenate([unpacked_sorted(x) for x in rows.column(1).to_pylist()])
                times = np.concatenate([unpacked(x, np.uint32) for x in rows.column(2).to_pylist()])
                different, which = np.unique(links, return_inverse=True)
                total = np.bincount(which, times, len(different)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(total), block)), pa.array(different.astype(np.int64)), pa.array(total)],
                    ["block", "link", "times"])

    return aligned.select("block", "links", "times").mapInArrow(gather, "block bigint, link bigint, times bigint")


def count_links(aligned: DataFrame) -> DataFrame:
    """Adds to each row of stored `aligned` how common its links are in all of them.

    `count_sum` adds up, over the row's links, how many links of the corpus join
    the same two token ids. `n_best` counts the links whose b-token is joined
    to no other a-token more often.
    """
    links = corpus_links(aligned)
    b_token = F.shiftright("link", 32).alias("b_token")
    counts = stored(links.groupBy("link").agg(F.sum("times").alias("total")), "token-links")
    highest = counts.groupBy(b_token).agg(F.max("total").alias("highest"))
    judged = counts.select("link", "total", b_token).join(highest, "b_token").select(
        "link", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = links.select("block", "link").join(judged, "link")
    kept = [c for c in aligned.columns if c not in ("links", "times")]

    def add(group: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("link")
        link, total = answers["link"].to_numpy().astype(np.uint64), answers["total"].to_numpy()
        best = answers["best"].to_numpy().astype(np.int64)
        sums = []
        for links, times in zip(group["links"].to_pylist(), group["times"].to_pylist(), strict=True):
            at, times = np.searchsorted(link, unpacked_sorted(links)), unpacked(times, np.uint32).astype(np.int64)
            sums.append((int(best[at] @ times), int(total[at] @ times)))
        out = group.select(kept)
        for name, values in zip(("n_best", "count_sum"), zip(*sums, strict=True), strict=True):
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add, f"{fields}, n_best bigint, count_sum bigint")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    aligned = align_documents(load(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "block", "links", "times"]
    return count_links(stored(aligned.select(*columns), "aligned-tokens")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
