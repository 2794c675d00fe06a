"""Conversations as training text with a loss mask.

A template names, for each role, the markers around a turn and whether its text
is trained on, and a finite-state machine says which role may follow which.
`format_conversations` turns the rows of each conversation into one list of
text segments with a loss flag each; their concatenation is the training text.

Turn texts are free-form and may contain the template's own markers or those
of other templates. Such control strings are broken up with a backslash after
their first character, and backslashes are doubled, so that no text can open
or close a turn and every text can be restored exactly.
"""

from __future__ import annotations

import dataclasses
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """Markers, trained roles, allowed transitions and further reserved strings.

    A turn reads `open` role `middle` text `close`. `follows` maps a state (the
    last role, or "" at the start) to the roles that may come next.
    """

    open: str = "<|turn|>"
    middle: str = "<|text|>"
    close: str = "<|end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )
    final: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                                 "<|im_start|>", "<|im_end|>", "<|startoftext|>", "<|endoftext|>")

    def __post_init__(self):
        markers = (self.open, self.middle, self.close)
        if any(len(c) < 2 or ESCAPE in c for c in (*markers, *self.reserved)):
            raise ValueError("control strings need two characters or more and no backslash")
        if len(set(markers)) < 3 or any(m[0] in n[1:] for m in markers for n in markers):
            raise ValueError("markers must differ, and none may contain a first character further on")

    def control_pattern(self) -> str:
        """Matches the first character of every control string."""
        both = sorted({self.open, self.middle, self.close, *self.reserved})
        return "|".join(f"{_literal(c[0])}(?={_literal(c[1:])})" for c in both)


def _literal(text: str) -> str:
    """`text` for a Java regular expression."""
    return re.sub(r"([^A-Za-z0-9])", r"\\\1", text)


def escape_text(text: Column, template: ChatTemplate) -> Column:
    doubled = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    return F.regexp_replace(doubled, f"({template.control_pattern()})", r"$1\\")


def restore_text(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(),
                         conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row a conversation: conv_id, valid, bad_turn, segments (text, loss), formatted.

    Turns are ordered by `turn`, those without a number first; equal numbers
    are ordered by role, then text, and repeated rows all stay. A null text or
    role is read as empty. A conversation whose roles the machine rejects, or
    that ends in a non-final state, is formatted too but has `valid` = false;
    `bad_turn` is the position from 0 of the first role that was not allowed,
    null when only the end is wrong. Rows without a conversation id form one
    conversation. Columns beyond the four named are not used.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    ordered = (turns.select(F.col(conv_col).alias("conv_id"), turn.alias("turn"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))

    allowed = F.array(*[F.lit(f"{len(a)}:{a}>{b}") for a, after in template.follows for b in after])
    step = lambda a, b: F.concat(F.length(a).cast("string"), F.lit(":"), a, F.lit(">"), b)
    # The machine: it stays where it is once a role was refused.
    run = F.aggregate(
        "turns",
        F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(False).alias("stuck")),
        lambda s, t: F.when(s["stuck"], s)
        .when(F.array_contains(allowed, step(s["state"], t["role"])),
              F.struct(t["role"].alias("state"), (s["at"] + 1).alias("at"), F.lit(False).alias("stuck")))
        .otherwise(F.struct(s["state"].alias("state"), s["at"].alias("at"), F.lit(True).alias("stuck"))),
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.open), escape_text(t["role"], template), F.lit(template.middle)),
                F.lit(False)),
        segment(escape_text(t["text"], template), t["role"].isin(*template.trained)),
        segment(F.lit(template.close), F.lit(False)),
    )))
    return (
        ordered.select("conv_id", run.alias("run"), segments.alias("segments"))
        .select(
            "conv_id",
            (~F.col("run.stuck") & F.col("run.state").isin(*template.final)).alias("valid"),
            F.when(F.col("run.stuck"), F.col("run.at")).alias("bad_turn"),
            "segments",
            F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        )
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted conversation holds, in order."""
    pieces = F.split(formatted, _literal(template.open), -1)
    # Before the first marker there is nothing.
    turns = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0)))
    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, template.close, 1)
        return F.struct(
            restore_text(F.substring_index(body, template.middle, 1)).alias("role"),
            restore_text(F.substring_index(body, template.middle, -1)).alias("text"),
        )
    return F.transform(turns, turn)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What formatted conversations say, read back from the output alone.

    Digests of all turns (role, newline, text, newline) and of the text under the loss mask,
    both restored, to compare the training text with its source.
    """
    turns = read_turns(F.col("formatted"), template)
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: restore_text(s["text"])), "")
    return (
        conversations.select("conv_id", "valid", "bad_turn", turns.alias("turns"), trained.alias("trained"),
                             F.length("formatted").cast("bigint").alias("formatted_chars"))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                                ""), 256).alias("turns_sha256"),
            F.length("trained").cast("bigint").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars", "valid", "bad_turn",
        )
    )
