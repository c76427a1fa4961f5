"""Chat formatting by prefix-target expansion.

Each assistant turn becomes a separate example: all preceding turns are context, and the loss mask covers only that
turn's text. Conversations are rendered in pages with a fixed number of turns, and an example has one row per page it
spans. Typical conversations fit on one page and produce single-row examples; very long ones are spread across tasks.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateloom.llm.tables import stored
from rateloom.session import task_count


class ChatTemplate(NamedTuple):
    """Template that renders a turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    marker and ``reserved`` string. This prevents turn injection, and ``unescape`` restores the original text exactly.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    # Control strings of widely used tokenizers, which would otherwise be read as special tokens.
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def escape(self, text: Column) -> Column:
        controls = (self.turn_start, self.text_start, self.turn_end, *self.reserved)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in ("\\", *controls)
        )
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn. ``role`` and ``text`` must already be escaped."""
        return F.concat(
            F.lit(self.turn_start),
            role,
            F.lit(self.text_start),
            text,
            F.lit(self.turn_end),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped ``(role, text)`` structs, one per turn."""
        regex = F.lit(
            "(?s)"
            + "(.*?)".join(
                map(re.escape, (self.turn_start, self.text_start, self.turn_end))
            )
        )
        roles, texts = (
            F.transform(F.regexp_extract_all(formatted, regex, group), self.unescape)
            for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: F.struct(role.alias("role"), text.alias("text")),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    page_turns: int = 256,
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into training examples.

    Returns ``(conv_id, n_turns, is_whole, page, text, loss_start, loss_end)``. An example is keyed by ``conv_id`` and
    ``n_turns``, the number of turns it includes; ``is_whole`` is true if it covers the full conversation. Its text is
    the concatenation of its rows in ``page`` order. On its last page, ``loss_start`` and ``loss_end`` are the code
    point offsets of the escaped reply, end exclusive; on other pages they are null. With ``keep_unanswered``, a
    conversation that does not end with a reply also produces a full example with no loss mask, so no turns are dropped.

    Null roles and texts are treated as empty. Turns are ordered by ``turn``, nulls last, then by role and text.
    Duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped. Empty input gives empty
    output, and other columns are ignored. Output size is quadratic in conversation length.
    """
    pages = stored(
        _paginate_turns(
            _add_turn_positions(turns, page_turns),
            template,
            target_role,
            keep_unanswered,
            page_turns,
        )
    )
    example_ends = pages.select("conv_id", "page", "text", F.inline("ends"))
    last_pages = example_ends.select(
        *("conv_id", "n_turns", "is_whole", "page"),
        F.substring("text", 1, F.col("length")).alias("text"),
        *("loss_start", "loss_end"),
    )
    context_page = F.explode(F.sequence(F.lit(0), F.col("page") - 1)).alias("page")
    context_keys = example_ends.filter("page > 0").select(
        "conv_id", "n_turns", "is_whole", context_page
    )
    # This join has a small input and a very large output, so set its partition count instead of sizing it by input.
    full_pages = pages.filter("not is_last").repartition(
        task_count(turns.sparkSession), "conv_id", "page"
    )
    context_pages = context_keys.join(
        full_pages.select("conv_id", "page", "text").hint("merge"), ["conv_id", "page"]
    )
    return last_pages.unionByName(context_pages, allowMissingColumns=True)


def extract_loss_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the unescaped text covered by an example row's loss mask, or null if the row has no mask."""
    return template.unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def _add_turn_positions(turns: DataFrame, bucket_size: int) -> DataFrame:
    """Add each turn's ``position`` and the conversation's ``total``, sorting each bucket of turn numbers separately."""
    rows = turns.dropna(subset="conv_id").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    rows = rows.withColumn("stretch", F.expr(f"turn div {bucket_size}"))
    conv_window = Window.partitionBy("conv_id")
    counts = rows.groupBy("conv_id", "stretch").count()
    offsets = counts.select(
        *("conv_id", "stretch"),
        (F.sum("count").over(conv_window.orderBy("stretch")) - F.col("count")).alias(
            "offset"
        ),
        F.sum("count").over(conv_window).alias("total"),
    )
    row_num = F.row_number().over(
        Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    )
    return rows.join(offsets.hint("merge"), ["conv_id", "stretch"]).withColumn(
        "position", F.col("offset") + row_num - 1
    )


def _paginate_turns(
    turns: DataFrame,
    template: ChatTemplate,
    target_role: str,
    keep_unanswered: bool,
    page_turns: int,
) -> DataFrame:
    """Return ``(conv_id, page, text, is_last, ends)``, where ``ends`` describes the examples that end on the page."""
    page_window = Window.partitionBy("conv_id", "page").orderBy("position")
    is_reply = F.col("role") == target_role
    is_whole = F.col("position") + 1 == F.col("total")
    loss_end = F.when(is_reply, F.col("length") - len(template.turn_end))
    example_end = F.struct(
        (F.col("position") + 1).alias("n_turns"),
        is_whole.alias("is_whole"),
        "length",
        (loss_end - F.col("text_length")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "rendered")))[
        "rendered"
    ]
    return (
        turns.withColumn("text", template.escape(F.col("text")))
        .select(
            *("conv_id", "position", "total", "role"),
            F.expr(f"position div {page_turns}").alias("page"),
            template.render(template.escape(F.col("role")), F.col("text")).alias(
                "rendered"
            ),
            F.length("text").alias("text_length"),
        )
        .withColumn("length", F.sum(F.length("rendered")).over(page_window).cast("int"))
        .groupBy("conv_id", "page")
        .agg(
            F.array_join(sorted_turns, "").alias("text"),
            F.bool_or(is_whole).alias("is_last"),
            F.collect_list(
                F.when(is_reply | (is_whole & F.lit(keep_unanswered)), example_end)
            ).alias("ends"),
        )
    )
