"""Formatting conversations as training windows within a token budget, in built-in functions only.

Prefix sums place every turn on its conversation's token axis, which is cut into cells as wide as a
window's room for new turns. The turns that start in one cell form a window, or two if the last one
overhangs too far. A window opens with the system turn and as much recent history as fits. Both are
repeats and carry no loss, so every assistant turn is a target exactly once.

A conversation of up to 1,024 turns is shuffled once, and all further steps run where it then lies.
No task holds a longer one: its sums are taken per stretch of turn numbers and then offset, and its
turns are gathered by cell.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountwire.llm.tables import stored
from accountwire.llm.texts import text_or_empty
from accountwire.operators.joins import skew_join, union_all

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256

_TURNS_PER_CHUNK = 1024
_MARKER_TOKENS = 4
_SORT_COLUMNS = ["turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Inside roles and texts a backslash is doubled, and one is put after the first character of each
    marker and each ``reserved`` string, so that no text can pose as a turn.
    """

    turn_start: str = "<s>"
    role_end: str = "[SEP]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "Control strings need two or more characters, and no backslash."
            )
        if any(one[0] in other[1:] for one in controls for other in controls):
            raise ValueError(
                "A control string's first character may only ever come first."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of their original ``role`` and ``text``."""

        def turn(piece: Column) -> Column:
            opened = F.substr(piece, F.lit(len(self.turn_start) + 1))
            parts = F.split(opened, re.escape(self.role_end))
            role, text = (self.unescape(parts[index]) for index in (0, 1))
            return F.struct(role.alias("role"), text.alias("text"))

        pieces = F.split(formatted, re.escape(self.turn_end))
        return F.transform(F.filter(pieces, lambda piece: piece != ""), turn)


def estimate_token_count(text: Column) -> Column:
    """A stand-in for a tokenizer: runs of up to eight letters or three digits, and single signs."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,8}|\p{N}{1,3}|\S"))


def _turn_size_columns() -> dict[str, Column]:
    return {"start": F.col("tokens"), "start_char": F.col("chars"), "place": F.lit(1)}


def _add_turn_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's ``start`` in tokens, ``start_char`` and ``place``, and the system turn."""
    so_far = (
        Window.partitionBy("conv_id")
        .orderBy(_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    system = F.when(F.col("role") == "system", F.struct("piece", "tokens", "chars"))
    sums = {
        name: F.sum(measure).over(so_far) - measure
        for name, measure in _turn_size_columns().items()
    }
    return turns.withColumns({**sums, "system": F.first(system).over(so_far)})


def _add_turn_offsets_chunked(turns: DataFrame) -> DataFrame:
    """The same columns, for conversations that no task should hold."""
    order = _SORT_COLUMNS
    measures = _turn_size_columns()
    turns = turns.withColumn("stretch", F.floor(F.col("turn") / _TURNS_PER_CHUNK))
    first = F.when(
        F.col("role") == "system", F.struct(*order, "piece", "tokens", "chars")
    )
    stretches = turns.groupBy("conv_id", "stretch").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
        F.min(F.struct("turn", "role")).alias("first"),
        F.min(first).alias("system"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("stretch")
    opens = F.col("first") == F.struct("system.turn", "system.role")
    offsets = stretches.select(
        "conv_id",
        "stretch",
        *(
            (F.sum(name).over(so_far) - F.col(name)).alias(f"{name}_offset")
            for name in measures
        ),
        F.first(F.when(opens, F.col("system").dropFields(*order)))
        .over(so_far)
        .alias("system"),
    )
    within = Window.partitionBy("conv_id", "stretch").orderBy(*order)
    within = within.rowsBetween(Window.unboundedPreceding, 0)
    return turns.join(offsets, ["conv_id", "stretch"]).withColumns(
        {
            name: F.col(f"{name}_offset") + F.sum(measure).over(within) - measure
            for name, measure in measures.items()
        }
    )


def format_windows(
    turns: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    template: ChatTemplate = ChatTemplate(),
    tokens: Column | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda windows: windows,
) -> DataFrame:
    """One row per window of ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    A window has its ``conv_id``, the number ``first_turn`` from 0 of its first new turn, the
    formatted ``text``, ``n_tokens``, the number ``n_repeated`` of leading turns that an earlier
    window has too, and ``loss_spans``: the ``offset`` and ``length`` in code points of each new
    assistant text. ``tokens`` counts a turn's text, by default roughly. At most ``history`` tokens
    of turns are repeated, besides a system turn that opens the conversation. ``finish`` transforms
    the windows of whole conversations, and can group them by ``conv_id`` without a further shuffle.

    No turn is cut or dropped. One that does not fit beside the system turn is a window of its own,
    marked ``over_budget``. Null texts and roles are empty, a null turn number comes last, equal
    numbers go by role and text, and repeated rows are separate turns. Rows with a null ``conv_id``
    are left out, other columns are ignored, and an empty table gives no windows.
    """
    if budget < 1 or history < 0:
        raise ValueError("budget must be positive and history must not be negative.")
    role = text_or_empty("role")
    text = text_or_empty("text")
    counted = F.greatest(
        estimate_token_count(text) if tokens is None else tokens, F.lit(0)
    )
    rows = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        (counted.cast("long") + _MARKER_TOKENS).alias("tokens"),
    )
    piece = F.concat(
        template.header(F.col("role")),
        template.escape(F.col("text")),
        F.lit(template.turn_end),
    )

    def windows(part: DataFrame, place: Callable[[DataFrame], DataFrame]) -> DataFrame:
        part = part.withColumn("piece", piece).withColumn(
            "chars", F.length("piece").cast("long")
        )
        cells = _bucket_turns(place(part), budget, history)
        return finish(_render_windows(_spans(cells, budget), budget, history, template))

    long = stored(
        rows.groupBy("conv_id").count().filter(F.col("count") > _TURNS_PER_CHUNK)
    )
    parts = []
    if not long.isEmpty():
        parts.append(
            windows(
                skew_join(rows, long, ["conv_id"], "semi"), _add_turn_offsets_chunked
            )
        )
        rows = skew_join(rows, long, ["conv_id"], "anti")
    return union_all([windows(rows.repartition("conv_id"), _add_turn_offsets), *parts])


def _bucket_turns(placed: DataFrame, budget: int, history: int) -> DataFrame:
    """Each cell's ``own`` turns, and as ``turns`` also those that its windows may repeat."""
    # The first cell also takes the system turn and the room that later windows give to history.
    system_tokens = F.coalesce(F.col("system.tokens"), F.lit(0))
    free = F.greatest(budget - system_tokens, F.lit(1))
    recall = F.least(F.lit(history), F.floor(free / 2))

    def cell_of(start: Column) -> Column:
        return F.greatest(
            F.floor((start - system_tokens - recall) / (free - recall)), F.lit(0)
        )

    own = cell_of(F.col("start"))
    later = cell_of(F.col("start") + recall)
    turn = F.struct(
        *("place", "start", "tokens", "start_char", "chars", "piece"),
        (F.col("role") == "assistant").alias("is_target"),
        (own == F.col("cell")).alias("is_own"),
    )
    return (
        placed.withColumn("cell", F.explode(F.sequence(own, later)))
        .groupBy("conv_id", "cell")
        .agg(
            F.first("system").alias("system"),
            F.sort_array(F.collect_list(turn)).alias("turns"),
        )
        .withColumn("own", F.filter("turns", lambda t: t["is_own"]))
        .filter(F.size("own") > 0)
    )


def _system_turn_overhead(field: str, first: Column) -> Column:
    """A measure of the system turn if the window that starts at ``first`` repeats it, else 0."""
    return F.coalesce(F.when(first["place"] > 0, F.col("system")[field]), F.lit(0))


def _spans(cells: DataFrame, budget: int) -> DataFrame:
    """The ``first`` and ``last`` new turn of each cell's one or two windows."""
    first = F.element_at("own", 1)
    last = F.element_at("own", -1)

    def span(start: Column, end: Column) -> Column:
        return F.struct(
            start.dropFields("piece").alias("first"),
            end.dropFields("piece").alias("last"),
        )

    needed = (
        _system_turn_overhead("tokens", first)
        + last["start"]
        + last["tokens"]
        - first["start"]
    )
    whole = (needed <= budget) | (F.size("own") == 1)
    split = F.array(span(first, F.try_element_at("own", F.lit(-2))), span(last, last))
    spans = F.when(whole, F.array(span(first, last))).otherwise(split)
    return cells.select("conv_id", "system", "turns", F.inline(spans))


def _render_windows(
    spans: DataFrame, budget: int, history: int, template: ChatTemplate
) -> DataFrame:
    first, last = F.col("first"), F.col("last")
    system_tokens = _system_turn_overhead("tokens", first)
    system_chars = _system_turn_overhead("chars", first)
    end = last["start"] + last["tokens"]
    spare = budget - system_tokens - (end - first["start"])
    recall = F.greatest(F.least(F.lit(history), spare), F.lit(0))
    earliest = F.greatest(first["start"] - recall, system_tokens)
    shown = F.filter(
        "turns", lambda t: (t["start"] >= earliest) & (t["place"] <= last["place"])
    )
    spans = spans.withColumn("shown", shown)

    opening = F.col("shown")[0]
    header = F.length(template.header(F.lit("assistant")))
    targets = F.filter(
        "shown", lambda t: t["is_target"] & (t["place"] >= first["place"])
    )

    def loss_span(turn: Column) -> Column:
        offset = system_chars + turn["start_char"] - opening["start_char"] + header
        length = turn["chars"] - header - len(template.turn_end)
        return F.struct(offset.alias("offset"), length.alias("length"))

    n_tokens = system_tokens + end - opening["start"]
    system_piece = F.when(system_tokens > 0, F.col("system.piece"))
    return spans.select(
        "conv_id",
        first["place"].alias("first_turn"),
        F.concat_ws("", system_piece, F.col("shown.piece")).alias("text"),
        n_tokens.alias("n_tokens"),
        (first["place"] - opening["place"] + (system_tokens > 0).cast("long")).alias(
            "n_repeated"
        ),
        F.transform(targets, loss_span).alias("loss_spans"),
        (n_tokens > budget).alias("over_budget"),
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add, from the formatted text alone, each window's ``new_turns`` and its ``loss_text``."""
    parsed = template.parse(F.col("text"))
    masked = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            F.substr("text", span["offset"].cast("int") + 1, span["length"].cast("int"))
        ),
    )
    return windows.withColumns(
        {
            "new_turns": F.filter(
                parsed, lambda _, index: index >= F.col("n_repeated")
            ),
            "loss_text": F.array_join(masked, ""),
        }
    )


def conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """What each conversation's windows read back as, to compare with its source.

    ``turns_sha256`` covers the role, a line feed, the text and a line feed of each of ``n_turns``,
    and ``loss_sha256`` the ``loss_chars`` under the mask. A digest needs its text in one task.
    """
    lines = F.transform(
        "new_turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    read = F.struct("first_turn", lines.alias("lines"), "loss_text")
    whole = (
        parse_windows(windows, template)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(read)).alias("read"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )
    lines = F.flatten("read.lines")
    loss = F.array_join("read.loss_text", "")
    return whole.select(
        "conv_id",
        F.size(lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
