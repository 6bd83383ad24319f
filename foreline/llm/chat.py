"""Rebuild conversations from their event log and render them as training text.

All transformations are native Spark expressions. Each conversation is split into parts with a fixed
number of messages, so even a heavily skewed conversation is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreline.llm.columns import sanitize_text
from foreline.operators.ordered import sum_before, with_running_aggregates

# Event kinds. A delta appends to a message's text; all others overwrite it.
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

# A message's events are pre-aggregated in chunks of this many sequence numbers.
_EVENTS_PER_CHUNK = 256


@dataclass(frozen=True)
class Template:
    """Chat template that formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Markers and ``reserved`` strings inside a role or text are escaped by inserting a backslash
    after their first character, and existing backslashes are doubled. This prevents text from
    injecting a turn, and ``unescape`` restores the original exactly.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.controls:
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"{control!r} needs two characters and may not hold a backslash"
                )
            if any(_can_overlap(control, marker) for marker in self.controls[:3]):
                raise ValueError(f"{control!r} could form across the edge of a marker")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings: the three markers, followed by the reserved strings."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in the text."""
        control_pattern = "|".join(map(_quote_regex, self.controls))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse rendered text into an array of ``(role, text)`` turns."""
        turn_start, role_end, turn_end = map(_quote_regex, self.controls[:3])
        turn_pattern = F.lit(f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"


def _can_overlap(control: str, marker: str) -> bool:
    splits = range(1, len(control))
    overlaps = any(
        marker.endswith(control[:i]) or marker.startswith(control[i:]) for i in splits
    )
    return overlaps or (marker in control and marker != control)


def unescape(text: Column) -> Column:
    """Reverse ``Template.escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated in order."""
    return F.array_join(
        F.transform(
            loss_spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length))
        ),
        "",
    )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns ``(conv_id, turn, role, text)`` to one message event per row.

    Rows are numbered by turn, nulls last. Rows with the same turn are all kept, with ties broken by
    role and text.
    """
    numbered = with_running_aggregates(
        turns.select("conv_id", "turn", "role", "text"),
        ["conv_id"],
        [F.asc_nulls_last(name) for name in ("turn", "role", "text")],
        position=sum_before(F.lit(1)),
    )
    event_cols = (F.col("position").alias("seq"), F.lit(MESSAGE).alias("kind"))
    return numbered.select("conv_id", "position", *event_cols, "role", "text")


def fold_events(events: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Reduce an event log to its final messages ``(conv_id, part, position, role, text)``.

    An event ``(conv_id, position, seq, kind, role, text)`` updates the message at ``position``.
    Events are applied in ``seq`` order, regardless of arrival order. Each message takes its latest
    non-null role. Deleted messages are dropped unless a later event overwrites their text.

    Duplicate events are applied once. Ties on ``seq`` are ordered with deltas last, then by role
    and text; a null ``seq`` sorts first. Null roles and texts become empty strings, and a null
    ``conv_id`` or ``position`` is a regular grouping key. Unknown event kinds and extra columns are
    ignored.
    """
    kind = F.col("kind")
    change = F.struct(
        F.col("seq").cast("long").alias("seq"),
        (kind == DELTA).alias("extends"),
        (kind == DELETE).alias("deleted"),
        "role",
        sanitize_text().alias("text"),
    )
    message_keys = ("conv_id", "part", "position")
    return (
        events.filter(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .withColumn("part", F.floor(F.col("position") / messages_per_part))
        .groupBy(
            *message_keys, F.floor(F.col("seq") / _EVENTS_PER_CHUNK).alias("stretch")
        )
        .agg(_aggregate_changes(change).alias("change"))
        .withColumn("change", _clear_superseded_text(F.col("change")))
        .groupBy(*message_keys)
        .agg(_aggregate_changes(F.col("change")).alias("final"))
        .filter(~F.col("final.deleted"))
        .select(*message_keys, sanitize_text("final.role").alias("role"), "final.text")
    )


def _clear_superseded_text(change: Column) -> Column:
    """Clear a chunk's text if a later chunk overwrites it, so only final text is collected."""
    window = Window.partitionBy("conv_id", "part").orderBy(
        "position", F.desc("stretch")
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    key = F.struct("position")
    is_superseded = (
        F.last(F.when(~change.extends, key), ignorenulls=True).over(preceding) == key
    )
    return change.withField("text", F.when(is_superseded, "").otherwise(change.text))


def _aggregate_changes(change: Column) -> Column:
    """Deduplicate changes and merge them in sequence order into a single equivalent change."""

    def apply_change(acc: Column, update: Column) -> Column:
        appended = acc.withField("text", F.concat(acc.text, update.text))
        merged = F.when(update.extends, appended).otherwise(update)
        return merged.withField("role", F.coalesce(update.role, acc.role))

    changes = F.sort_array(F.collect_set(change))
    return F.aggregate(F.slice(changes, 2, F.size(changes)), changes[0], apply_change)


def render(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """Render final messages as one ``(conv_id, part, n_turns, formatted, loss_spans)`` per part.

    Concatenating the parts in order gives the full conversation. ``loss_spans`` holds the
    ``(start, length)`` within ``formatted`` of each text whose role is in ``learned_roles``.
    Offsets are zero-based and measured in code points.
    """
    header, body = F.col("header"), F.col("body")
    turn_text = F.concat(header, body, F.lit(template.turn_end))
    window = Window.partitionBy("conv_id", "part").orderBy("position")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    start = F.zeroifnull(F.sum(F.length(turn_text)).over(preceding)) + F.length(header)
    span = F.struct(start.cast("int").alias("start"), F.length(body).alias("length"))
    role = template.escape(F.col("role"))
    return (
        messages.withColumns(
            {
                "header": F.concat(
                    F.lit(template.turn_start), role, F.lit(template.role_end)
                ),
                "body": template.escape(F.col("text")),
            }
        )
        .withColumn("span", F.when(F.col("role").isin(*template.learned_roles), span))
        .withColumn("turn", F.struct("position", turn_text.alias("written")))
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(F.sort_array(F.collect_list("turn")).written, "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def format_conversations(
    events: DataFrame, template: Template = Template(), messages_per_part: int = 256
) -> DataFrame:
    """Reduce an event log to its final messages and render them. An empty log returns no rows."""
    return render(fold_events(events, messages_per_part), template)
