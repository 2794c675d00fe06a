"""Texts scored by a smoothed n-gram model, run as a weighted backoff automaton.

The model covers the n-grams of every text that it may learn from, so it grows
with the corpus and is never held whole anywhere. Documents are read once into
blocks. Each block asks for the corpus-wide counts of its own distinct n-grams,
which are summed by ranges of their hash, and builds from them the part of the
automaton that its texts can reach:

* a state is a context of up to `order - 1` words that the training texts hold;
* an arc (state, word) stands for a counted n-gram, bears its log-probability
  and leads to the longest context that the text then ends with;
* a failure arc bears the backoff weight and leads to the context without its
  first word.

One walk from left to right carries the state and adds up the log-probabilities,
many texts side by side. With c for counts, h for a context, h' for the same
without its first word and s for the strength of the order:

    p(w | h) = (c(h w) + s * p(w | h')) / (c(h) + s)
    p(w)     = (c(w) + 0.5) / (N + 0.5 * (V + 1))

which sums to one over the V known tokens and one unknown. Words are compared
as 64-bit hashes with A-Z lower-cased; each text closes with an end token.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.blocks import packed, packed_sorted, text_blocks, unpacked, unpacked_sorted
from linkrank.llm.common import load, stored, text_column
from linkrank.llm.words import BASE, LOWER, find_words, mixed, raw_bytes

# How many tokens of evidence the next shorter context is worth, for contexts of one word, two words, ...
STRENGTHS = (500.0, 10.0)
# Bytes of text in one block: its part of the automaton takes some 30 times as much memory.
BLOCK_BYTES = 5_000_000
# Hashes of longer n-grams have so many bits more than it takes to number all tokens of the
# corpus. One n-gram in 2**28 then shares its count with another one, whatever the size.
SPARE_BITS = 28
# N-grams that one task of the count sums up at a time.
RANGE_KEYS = 1_000_000
# Tokens of a text that one lane of the walk covers.
LANE_TOKENS = 512

END = np.uint64(0x5D1E0F7A3C2B4968)  # stands for the end of a text among the hashes of words

BLOCKS = "block bigint, ids array<{id}>, learned binary, sizes binary, tokens binary, words binary, n_tokens bigint, n_learned bigint"


def read_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block of `docs` (doc_id, text, learned): its words once, and each text as their numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, steps in text_blocks(batches, "text", block_bytes):
            ids, learned, sizes, keys = [], [], [], []
            for step in steps:
                ids.append(step.column(0))
                learned.append(step.column(2).to_numpy(zero_copy_only=False).astype(bool))
                data, offsets = raw_bytes(text_column(step, "text"))
                found = find_words(LOWER[data], offsets)
                sizes.append(np.diff(found.first) + 1)
                # Even hashes stay apart when n-grams drop the lowest bit.
                keys.append(np.insert(found.key & ~np.uint64(1), found.first[1:], END))
            size, known = np.concatenate(sizes), np.concatenate(learned)
            words, tokens = np.unique(np.concatenate(keys), return_inverse=True)
            ids = pa.concat_arrays(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([packed(known)]), pa.array([packed(size)]), pa.array([packed(tokens.astype(np.uint32))]),
                pa.array([packed_sorted(words)]), pa.array([len(tokens)]), pa.array([int(size[known].sum())]),
            ], ["block", "ids", "learned", "sizes", "tokens", "words", "n_tokens", "n_learned"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "learned").mapInArrow(read, BLOCKS.format(id=id_type))


@dataclasses.dataclass
class Block:
    """A block's texts as one run of tokens; `words[tokens]` are their hashes."""

    sizes: np.ndarray
    learned: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    bits: int

    @classmethod
    def of(cls, row: dict, all_tokens: int) -> Block:
        return cls(unpacked(row["sizes"], np.int64), unpacked(row["learned"], bool), unpacked(row["tokens"], np.int32),
                   unpacked_sorted(row["words"]), min(63, all_tokens.bit_length() + SPARE_BITS))

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For lengths 1 to `order`: where n-grams end, and their hashes (`bits` bits; 63 for single words)."""
        place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        word = self.words[self.tokens]
        key = word
        for length in range(1, order + 1):
            at = np.flatnonzero(place >= length - 1)
            yield at, key[at] >> np.uint64(1 if length == 1 else 64 - self.bits)
            key = np.concatenate([key[:1], mixed(key[:-1] * BASE + word[1:])])


def corpus_counts(blocks: DataFrame, order: int, keys: int, range_keys: int) -> DataFrame:
    """How often the learned texts of all blocks hold each n-gram of each block.

    Rows (block, length, part, counts): the counts follow the block's distinct
    n-grams of that length in the order of their hashes, part by part. Rows
    without a block give the number of different learned n-grams in `known`.
    `keys` is the number of tokens in all blocks; it sets how many parts the
    hashes are divided into.
    """
    parts = max(1, -(-keys // range_keys))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block.of(row, keys)
                unlearned = np.repeat(~block.learned, block.sizes).astype(np.uint64)
                for length, (at, key) in enumerate(block.ngrams(order), 1):
                    # The lowest bit tells learned from other occurrences, so one plain sort groups both.
                    both = np.sort(key << np.uint64(1) | unlearned[at])
                    key = both >> np.uint64(1)
                    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
                    times = np.add.reduceat(1 - (both & np.uint64(1)).astype(np.int64), first) if len(first) else first
                    key = key[first]
                    bits = 63 if length == 1 else block.bits
                    borders = np.array([(i << bits) // parts for i in range(1, parts)], np.uint64)
                    cuts = [0, *np.searchsorted(key, borders), len(key)]
                    rows = [(row["block"], length, part, packed_sorted(key[a:b]), packed(times[a:b].astype(np.uint32)))
                            for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                         ["block", "length", "part", "keys", "times"])

    def add(group: pa.Table) -> pa.Table:
        keys = [unpacked_sorted(k) for k in group["keys"].to_pylist()]
        times = np.concatenate([unpacked(t, np.uint32) for t in group["times"].to_pylist()])
        different, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, times, len(different)).astype(np.int64)
        answers = np.split(total[which], np.cumsum([len(k) for k in keys])[:-1])
        length, part = group["length"][0].as_py(), group["part"][0].as_py()
        return pa.table({
            "block": pa.array([*group["block"].to_pylist(), None], pa.int64()),
            "length": [length] * (len(keys) + 1), "part": [part] * (len(keys) + 1),
            "counts": pa.array([*map(packed, answers), None], pa.binary()),
            "known": pa.array([None] * len(keys) + [np.count_nonzero(total)], pa.int64())})

    asked = blocks.select("block", "learned", "sizes", "tokens", "words").mapInArrow(
        ask, "block bigint, length bigint, part bigint, keys binary, times binary")
    return asked.groupBy("length", "part").applyInArrow(
        add, "block bigint, length bigint, part bigint, counts binary, known bigint")


class BackoffAutomaton:
    """States and arcs for the n-grams of one block, from their corpus-wide counts."""

    def __init__(self, block: Block, counts: list[np.ndarray], total: int, vocabulary: int, strengths: tuple[float, ...]):
        self.size = len(block.words)
        self.order = len(counts)
        self.count = counts[0]
        self.unigram = (self.count + 0.5) / (total + 0.5 * (vocabulary + 1))
        end = np.searchsorted(block.words, END)
        # State 0 is the empty context; then come known words, known pairs, ...
        goes_on = (self.count > 0) & (np.arange(self.size) != end) & (self.order > 1)
        state = np.where(goes_on, np.cumsum(goes_on), 0).astype(np.int32)
        states = int(state.max(initial=0)) + 1
        fail, seen = [np.zeros(states, np.int64)], [np.zeros(1), self.count[np.flatnonzero(state)]]
        strength = [np.ones(1), np.full(states - 1, strengths[0] if strengths else 0.0)]
        self.word_state = state
        arcs, weights, targets = [], [], []
        # Per position: the state of the n-gram that ends there, its count and its probability.
        here, chance, held = state[block.tokens], self.unigram[block.tokens], self.count[block.tokens]
        for length, (at, key) in enumerate(block.ngrams(self.order), 1):
            if length == 1:
                continue
            _, first, which = np.unique(key, return_index=True, return_inverse=True)
            times, place = counts[length - 1], at[first]
            s = strengths[length - 2]
            word = block.tokens[place]
            p = (times + s * chance[place]) / (held[place - 1] + s)
            known = times > 0
            is_state = known & (word != end) & (length < self.order)
            number = np.where(is_state, states - 1 + np.cumsum(is_state), 0).astype(np.int32)
            arcs.append(here[place - 1][known].astype(np.int64) * self.size + word[known])
            weights.append(np.log10(p[known]))
            targets.append(np.where(is_state, number, here[place])[known])
            fail.append(here[place][is_state])
            seen.append(times[is_state])
            if length < self.order:
                strength.append(np.full(np.count_nonzero(is_state), strengths[length - 1]))
            states += np.count_nonzero(is_state)
            new_here, new_chance, new_held = np.zeros_like(here), np.zeros_like(chance), np.zeros_like(held)
            new_here[at], new_chance[at], new_held[at] = number[which], p[which], times[which]
            here, chance, held = new_here, new_chance, new_held
        self.fail = np.concatenate(fail)
        seen, strength = np.concatenate(seen), np.concatenate(strength)
        self.backoff = np.log10(strength / (seen + strength))
        arc = np.concatenate(arcs) if arcs else np.zeros(0, np.int64)
        order = np.argsort(arc)
        self.arc = np.append(arc[order], np.iinfo(np.int64).max)
        self.weight = np.concatenate([*weights, [0.0]])[np.append(order, len(order))]
        self.target = np.concatenate([*targets, [0]])[np.append(order, len(order))]
        self.word_weight = np.log10(self.unigram)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states and the log-probabilities of reading `word` in `state`."""
        score, after = np.zeros(len(state)), self.word_state[word]
        rest = np.flatnonzero(state)
        while len(rest):
            arc = state[rest] * self.size + word[rest]
            at = np.searchsorted(self.arc, arc)
            found = self.arc[at] == arc
            there = rest[found]
            score[there] += self.weight[at[found]]
            after[there] = self.target[at[found]]
            rest = rest[~found]
            score[rest] += self.backoff[state[rest]]
            state[rest] = self.fail[state[rest]]
            state[there] = -1
            rest = rest[state[rest] > 0]
        plain = state == 0
        score[plain] += self.word_weight[word[plain]]
        return after, score

    def walk(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The log-probability of each text.

        Long texts are walked in lanes. A lane first reads the `order - 1`
        tokens before it, after which its state is that of an unbroken walk.
        """
        lanes = -(-sizes // LANE_TOKENS)
        owner = np.repeat(np.arange(len(sizes)), lanes)
        within = (np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE_TOKENS
        ahead = np.minimum(within, self.order - 1)
        start = (np.cumsum(sizes) - sizes)[owner] + within - ahead
        length = np.minimum(sizes[owner] - within, LANE_TOKENS) + ahead
        longest = np.argsort(-length, kind="stable")
        owner, ahead, start, length = owner[longest], ahead[longest], start[longest], length[longest]
        state, total = np.zeros(len(owner), np.int64), np.zeros(len(owner))
        for i in range(int(length.max(initial=0))):
            live = np.searchsorted(-length, -i)
            state[:live], score = self.step(state[:live], tokens[start[:live] + i])
            total[:live] += np.where(i >= ahead[:live], score, 0)
        return np.bincount(owner, total, len(sizes))


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text",
                strengths: tuple[float, ...] = STRENGTHS, block_bytes: int = BLOCK_BYTES,
                range_keys: int = RANGE_KEYS) -> DataFrame:
    """Scores every text of `docs` by a model of the texts for which `learned` is true.

    Returns (doc_id, learned, n_tokens, n_known, train_tokens, base_score,
    score): one row per input row, named so whatever `id_col` is; other columns
    are dropped. `base_score` uses single tokens only, `score` contexts of up to
    `len(strengths)` words. A null text is an empty one and has the end token
    alone; a null in `learned` counts as false. Repeated rows count again and
    score alike. An empty table gives an empty result.
    """
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                         F.coalesce(learned, F.lit(False)).alias("learned"))
    blocks = stored(read_blocks(chosen, block_bytes), "text-blocks")
    order = len(strengths) + 1
    all_tokens, train_tokens = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_learned"), F.lit(0))).first()
    counts = stored(corpus_counts(blocks, order, all_tokens, range_keys), "ngram-counts")
    vocabulary = counts.where("length = 1").agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    id_type = chosen.schema["doc_id"].dataType.simpleString()

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        row = group.slice(0, 1)
        block = Block.of(row.select(["sizes", "learned", "tokens", "words"]).to_pylist()[0], all_tokens)
        by_length = [[] for _ in range(order)]
        for answer in answers.sort_by([("length", "ascending"), ("part", "ascending")]).to_pylist():
            by_length[answer["length"] - 1].append(unpacked(answer["counts"], np.int64))
        found = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in by_length]
        automaton = BackoffAutomaton(block, found, train_tokens, vocabulary, strengths)
        owner = np.repeat(np.arange(len(block.sizes)), block.sizes)
        n = len(block.sizes)
        return pa.table({
            "doc_id": row["ids"].combine_chunks().flatten(), "learned": block.learned, "n_tokens": block.sizes,
            "n_known": np.bincount(owner, automaton.count[block.tokens] > 0, n).astype(np.int64),
            "train_tokens": np.full(n, train_tokens),
            "base_score": np.bincount(owner, automaton.word_weight[block.tokens], n),
            "score": automaton.walk(block.tokens, block.sizes)})

    columns = ["block", "ids", "learned", "sizes", "tokens", "words"]
    answers = counts.where("block is not null").select("block", "length", "part", "counts")
    return blocks.select(columns).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")


def scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents; one hash class of five is held out from learning."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
