"""Render conversations into training windows of limited length, with loss masks.

Running sums of turn tokens cut a conversation into turn-aligned spans. Every window opens
with the conversation's system turn, repeats the end of the span before it as context as far
as the budget allows, and then gives its own turns. Only the assistant texts of its own turns
are marked for the loss, so repeated targets are learned once. All steps are DataFrame
expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
TARGET_ROLE = "assistant"

START, END = "<|im_start|>", "<|im_end|>"
# A token is about four letters, three digits or one other sign.
TOKEN_PATTERN = r"[\p{L}\p{M}]{1,4}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"


def escaped(text: Column) -> Column:
    r"""Text in which no control string can stand: \ becomes \b and <| becomes <\p."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("<\\p"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def escaped_role(role: Column) -> Column:
    r"""A role stands on one line, so its line feeds become \n."""
    return F.replace(escaped(role), F.lit("\n"), F.lit("\\n"))


def unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit("\\n"), F.lit("\n")))


def estimated_tokens(text: Column) -> Column:
    return F.regexp_count(text, F.lit(TOKEN_PATTERN)) + 4


def _turn_room(window_tokens: int) -> Column:
    """Tokens of a window for other turns than the retained system turn."""
    return F.greatest(F.lit(window_tokens) - F.coalesce("system.tokens", F.lit(0)), F.lit(window_tokens // 2))


def _spans(turns: DataFrame, window_tokens: int) -> DataFrame:
    """Give every turn its window number, and every conversation its retained system turn.

    A system turn is retained if it opens the conversation. What it leaves of the window, half
    the window at least, is room for turns. The room is halved: a span holds the turns that end within one half-stretch
    of the running sum, so with the turn that reaches in from the left it still fits. A turn
    longer than that gets a window of its own and is never cut.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    sofar = order.rowsBetween(Window.unboundedPreceding, 0)
    opening = F.first(F.struct("role", "text", "tokens")).over(sofar)
    system = F.when(opening["role"] == "system", opening)
    stretch = F.greatest(F.lit(1), F.expr("turn_room div 2"))
    long_turn = F.col("tokens") > F.col("stretch")
    return (
        turns.withColumn("position", F.row_number().over(order))
        .withColumn("system", system).withColumn("turn_room", _turn_room(window_tokens)).withColumn("stretch", stretch)
        .withColumn("reached", F.sum("tokens").over(sofar))
        .withColumn("alone", (long_turn | F.coalesce(F.lag(long_turn).over(order), F.lit(False))).cast("long"))
        .withColumn("cell", F.struct(F.expr("(reached - 1) div stretch"), F.sum("alone").over(sofar)))
        .withColumn("opens", F.coalesce(F.col("cell") != F.lag("cell").over(order), F.lit(True)).cast("long"))
        .withColumn("window", F.sum("opens").over(sofar))
    )


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(START), escaped_role(turn["role"]), F.lit("\n"), escaped(turn["text"]), F.lit(END + "\n"))


def training_windows(
    conversations: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS,
) -> DataFrame:
    """Windows (conv_id, window, text, own_from, loss) of conversations (conv_id, turn, role, text).

    own_from is where the window's own turns begin in text, and loss the spans (start, end) of
    their assistant texts, all in code points. Turns are ordered by turn, then role and text;
    null roles and texts are empty, repeated rows are turns of their own, other columns are
    ignored. Every turn is some window's own exactly once. A window exceeds window_tokens only
    if a single turn does, or if the system turn takes more than half of it.
    """
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        estimated_tokens(text).cast("long").alias("tokens"))
    spans = _spans(turns, window_tokens).groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("position", "role", "text", "tokens", "reached"))).alias("own"),
        F.first("system").alias("system"), F.sum("tokens").alias("own_tokens"))
    before = F.lag("own").over(Window.partitionBy("conv_id").orderBy("window"))
    room = F.least(F.lit(history_tokens), _turn_room(window_tokens) - F.col("own_tokens"))
    own_start = F.col("own")[0]["reached"] - F.col("own")[0]["tokens"]
    repeated = F.filter(F.coalesce("before", F.array()), lambda turn: (
        (F.col("own_start") - turn["reached"] + turn["tokens"] <= F.col("room"))
        & ((turn["position"] > 1) | F.col("system").isNull())))
    system = F.when((F.col("window") > 1) & F.col("system").isNotNull(), _rendered(F.col("system"))).otherwise("")
    lengths = F.transform("own", lambda turn: F.struct(
        (turn["role"] == TARGET_ROLE).alias("target"),
        (F.length(escaped_role(turn["role"])) + len(START) + 1).alias("head"),
        F.length(escaped(turn["text"])).alias("body")))
    placed = F.aggregate(
        "lengths", F.struct(F.length("context").alias("at"), F.expr("array() :: array<struct<start:int,end:int>>").alias("loss")),
        lambda done, turn: F.struct(
            (done["at"] + turn["head"] + turn["body"] + len(END) + 1).alias("at"),
            F.when(turn["target"], F.concat(done["loss"], F.array(F.struct(
                (done["at"] + turn["head"]).alias("start"), (done["at"] + turn["head"] + turn["body"]).alias("end")))))
            .otherwise(done["loss"]).alias("loss")))
    return (
        spans.withColumn("before", before).withColumn("room", room).withColumn("own_start", own_start)
        .withColumn("context", F.concat(system, F.array_join(F.transform(repeated, _rendered), "")))
        .withColumn("lengths", lengths)
        .select("conv_id", "window", F.concat("context", F.array_join(F.transform("own", _rendered), "")).alias("text"),
                F.length("context").alias("own_from"), placed["loss"].alias("loss"))
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What each conversation's windows teach, recovered from their text and masks alone.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of every
    turn), loss_chars and loss_sha256 (over all text under the masks), and formatted_chars.
    """
    own = F.filter(F.split(F.expr("substring(text, own_from + 1)"), r"<\|im_start\|>"), lambda part, at: at > 0)
    turn = lambda part: F.concat(
        unescaped_role(F.substring_index(part, "\n", 1)), F.lit("\n"),
        unescaped(F.substring(part, F.instr(part, F.lit("\n")) + 1,
                              F.length(part) - F.instr(part, F.lit("\n")) - len(END) - 1)), F.lit("\n"))
    learned = F.transform("loss", lambda span: unescaped(
        F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"])))
    parts = windows.select(
        "conv_id", "window", F.length("text").cast("long").alias("chars"), F.size(own).cast("long").alias("turns"),
        F.array_join(F.transform(own, turn), "").alias("own"), F.array_join(learned, "").alias("learned"))
    joined = lambda name: F.array_join(F.transform(F.col("parts"), lambda part: part[name]), "")
    return (
        parts.groupBy("conv_id").agg(
            F.array_sort(F.collect_list(F.struct("window", "own", "learned"))).alias("parts"),
            F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", "n_turns", F.sha2(joined("own"), 256).alias("turns_sha256"),
                F.length(joined("learned")).cast("long").alias("loss_chars"),
                F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars")
    )
