"""Personal data and secrets in texts: strict patterns plus a boosted classifier.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers; these spans are always reported. Loose generators
propose many more overlapping spans: long numbers, mixed runs of letters and
digits, and values assigned to names. Boosted trees judge each proposal by
its format and the text around it. Those that reach a calibrated threshold
and don't overlap a better span are reported as well.

There are no hand-made labels to learn from. The trees learn from all texts,
into each of which a generated national phone, identity or account number is
placed. These, the strict patterns and credential assignments mark the positive
spans, and every other proposal counts as negative.
"""

from __future__ import annotations

import bisect
import dataclasses
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.boosting import Trees, binned, feature_cuts, fit_trees, packed, rounded, unpacked, with_cuts
from linkrank.llm.common import load, small_steps, stored, text_column
from linkrank.llm.words import raw_bytes

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Loose generators: a long number, a run with letters and digits, an assigned value.
NUMBER = re.compile(r"(?<![0-9A-Za-z])\+?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])")
BLOB = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{10,}+")
ASSIGNED = re.compile(r"[=:][ \t]{0,2}[\"']?([^\s\"',;]{6,}+)")
CREDENTIAL = re.compile(r"(?i)(?:token|passw(?:or)?d|pwd|secret|api[_-]?key|credential)[\"']?[ \t]{0,2}[=:][ \t]{0,2}[\"']?$")
PROPOSED = (("number", NUMBER, 0), ("secret", BLOB, 0), ("secret", ASSIGNED, 1))

# Words that announce a personal number, and the forms of those placed into texts
# (0 is any digit). Bare digits are personal only after such a word.
CUES = ("phone", "tel.", "call", "fax", "mobile", "Telefon", "Handy", "teléfono", "téléphone", "SSN", "social security",
        "account", "acct", "Konto", "cuenta", "compte")
NAMED = re.compile(r"(?i)\b(?:" + "|".join(re.escape(c.rstrip(".")) for c in CUES) + r")\b[^\n0-9]{0,12}$")
FORMATTED = ("(000) 000-0000", "000-000-0000", "000.000.0000", "00 00 00 00 00", "000 0000000", "000-00-0000")
BARE = ("0000000", "000000000", "0000000000", "000000000000", "0000 0000 00")
GAP = re.compile(r"(?<=[^\W\d]) (?=[^\W\d])")

PRECISION = 0.99
# Thresholds are multiples of one in this many.
STEPS = 10_000
CONTEXT = 24


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: the longest local part before each @ that a domain follows."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        free = domain.end() if domain else at + 1
        if domain:
            yield at - local, free
        at = text.find("@", free)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind as listed, then start."""
    out = [("email", *span) for span in emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return out
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text)
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Everything that might be personal or secret; spans overlap and may repeat others."""
    return sorted({(kind, *m.span(group)) for kind, pattern, group in PROPOSED for m in pattern.finditer(text)})


FEATURES = ("length", "digits", "letters", "upper", "hex", "separators", "groups", "distinct", "plus", "quoted",
            "assigned", "credential", "letter_before", "letter_after", "luhn", "number", "digit_context",
            "named", "first_group", "last_group")


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """The format of a span and its surroundings, in the order of FEATURES."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    digits = [c for c in span if "0" <= c <= "9"]
    groups = re.findall("[0-9]+", span) or [""]
    size = max(1, len(span))
    return [
        len(span), len(digits), sum(c.isalpha() for c in span) / size, sum(c.isupper() for c in span) / size,
        sum(c in "0123456789abcdef" for c in span) / size, sum(c in " ().-/_" for c in span) / size,
        len(re.findall("[0-9]+", span)), len(set(span)) / size, span.startswith("+"), before[-1:] in ('"', "'"),
        bool(re.search(r"[=:]\s*[\"']?$", before)), bool(CREDENTIAL.search(before)),
        before[-1:].isalpha(), after[:1].isalpha(), 12 <= len(digits) <= 19 and luhn("".join(digits)),
        kind == "number", sum(c.isdigit() for c in before + after),
        bool(NAMED.search(before)), len(groups[0]), len(groups[-1]),
    ]


def with_numbers(text: str) -> tuple[str, list[tuple[str, int, int]]]:
    """`text` with a generated personal number between two of its words, and where that is; the same for each call."""
    rng = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    gaps = [m.start() for m in GAP.finditer(text)]
    if not gaps:
        return text, []
    at, named = rng.choice(gaps), rng.random() < 0.6
    form = rng.choice(FORMATTED + BARE if named else FORMATTED)
    number = re.sub("0", lambda _: str(rng.randrange(10)), form)
    lead = f" {rng.choice(CUES)}{rng.choice((' ', ': '))}" if named else " "
    # A leading bracket is no part of what the generator proposes.
    start = at + len(lead) + number.startswith("(")
    return text[:at] + lead + number + text[at:], [("number", start, at + len(lead) + len(number))]


def weak_label(text: str, span: tuple[str, int, int], known: list[tuple[str, int, int]]) -> bool:
    """Whether a proposal lies in a known span or is the value of a credential."""
    _, start, end = span
    if any(a <= start and end <= b for _, a, b in known):
        return True
    return bool(CREDENTIAL.search(text[max(0, start - CONTEXT):start])) and any(c.isdigit() for c in text[start:end])


@dataclasses.dataclass
class SpanModel:
    """Trees and, for each kind of proposal, the probability it must reach."""

    trees: Trees
    thresholds: dict[str, float]


def calibrate(step: np.ndarray, size: np.ndarray, right: np.ndarray, precision: float) -> float:
    """The lowest threshold at which held-out proposals reach `precision`; above 1 if none does.

    Of the proposals with a probability of `step` / STEPS, `size` in all, `right` are positive.
    """
    order = np.argsort(-step)
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.cumsum(size[order]))
    return max(0.5, float(step[order][good[-1]]) / STEPS) if len(good) else 2.0


def fit_spans(rows: DataFrame, precision: float = PRECISION) -> SpanModel | None:
    """Trees from the `rows` (x, label, number, held, weight) that are not held out, thresholds from the rest.

    None if there is only one label.
    """
    cuts = feature_cuts(rows)
    rows = stored(binned(rows, cuts), "span-bins")
    trees = fit_trees(rows.where("not held"))
    if not trees:
        return None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = trees.probability(unpacked(batch["x"], np.uint8)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array((found * STEPS).astype(np.int32)), *batch.columns[1:]],
                                             ["step", *batch.schema.names[1:]])

    held = (rows.where("held").select("x", "number", "label", "weight")
            .mapInArrow(judge, "step int, number boolean, label boolean, weight bigint").groupBy("number", "step")
            .agg(F.sum("weight").alias("size"), F.sum(F.when(F.col("label"), F.col("weight")).otherwise(0)).alias("right")).toArrow())
    number, *found = (held[c].to_numpy() for c in ("number", "step", "size", "right"))
    return SpanModel(with_cuts(trees, cuts), {kind: calibrate(*(c[own] for c in found), precision)
                                              for kind, own in (("number", number), ("secret", ~number))})


def train_spans(docs: DataFrame) -> SpanModel | None:
    """A model from all proposals in `docs` (doc_id, text); thresholds come from a third of the texts, the trees from the others.

    Texts without a digit or an @ have no personal data, see `find_personal_data`.
    """
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, "text"):
            x, labels, held = [], [], []
            for text in text_column(batch, "text").to_pylist():
                turn = zlib.crc32(text.encode("utf-8", "replace")) % 3 == 2
                text, placed = with_numbers(text)
                known = strict_spans(text) + placed
                for span in proposals(text):
                    x.append(features(text, *span))
                    labels.append(weak_label(text, span, known))
                    held.append(turn)
            if x:
                x = np.array(x, float)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(packed(x), pa.binary()), pa.array(labels), pa.array(x[:, FEATURES.index("number")] > 0),
                     pa.array(held)], ["x", "label", "number", "held"])

    kinds = ["x", "label", "number", "held"]
    rows = (docs.where(F.col("text").rlike("[0-9@]")).select("text")
            .mapInArrow(propose, "x binary, label boolean, number boolean, held boolean")
            .groupBy(*kinds).agg(F.count("*").alias("weight")))
    return fit_spans(stored(rows, "span-features"))


def added_spans(text: str, strict: list[tuple[str, int, int]], model: SpanModel | None) -> list[tuple[str, int, int]]:
    """Accepted proposals, the longest (then most probable) first, none overlapping another or a strict span.

    A whole value thus goes before its parts, so nothing of it is left over.
    """
    spans = proposals(text) if model else []
    if not spans:
        return []
    found = model.trees.probability(rounded(np.array([features(text, *s) for s in spans], float)))
    # Disjoint ranges in order; strict spans of different kinds may overlap, so they are joined first.
    taken, out = [], []
    for _, a, b in sorted(strict, key=lambda s: s[1]):
        if taken and a < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(b, taken[-1][1]))
        else:
            taken.append((a, b))
    for i in np.lexsort((-found, [a - b for _, a, b in spans])):
        kind, start, end = spans[i]
        at = bisect.bisect(taken, (start, end))
        free = (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0])
        if free and found[i] >= model.thresholds[kind]:
            taken.insert(at, (start, end))
            out.append(spans[i])
    return sorted(out)


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """(doc_id, base, added) for `docs` (doc_id, text): arrays of (kind, start, end) in code points.

    `base` holds the strict spans by kind as in KINDS, then start; `added` the
    accepted proposals. Null and empty texts have none.
    """
    wanted = np.zeros(256, np.int64)
    wanted[[*b"0123456789@"]] = 1
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, "text"):
            texts = text_column(batch, "text")
            data, offsets = raw_bytes(texts)
            seen = np.concatenate([[0], np.cumsum(wanted[data])])
            base, added = [[] for _ in texts], [[] for _ in texts]
            # Every kind of span has a digit or an @.
            for i in np.flatnonzero(seen[offsets[1:]] > seen[offsets[:-1]]):
                text = texts[int(i)].as_py()
                base[i] = strict_spans(text)
                added[i] = added_spans(text, base[i], model)
            named = lambda rows: pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in r] for r in rows], span)
            yield pa.RecordBatch.from_arrays([batch.column(0), named(base), named(added)], ["doc_id", "base", "added"])

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, base {spans}, added {spans}")


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """`text` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def located_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of the strict spans, and all spans."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_personal_data(docs, train_spans(docs)).select(
        "doc_id", *map(count, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"),
        joined(F.concat("base", "added")).alias("spans"))
