"""Read CSV files with headers as raw records, in parallel per file even with multiline records.

Spark's `multiLine` option reads each file in a single task, because a task that starts mid-file
cannot know whether it is inside a quoted field. This reader evaluates every block for both initial
quote states, then resolves the actual state in a pass over one summary row per block.

A quoted field continues across a line break only if its closing quote is at the end of a field.
Otherwise its first line is a malformed record on its own, and parsing restarts on the next line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from parcelscope.operators.frames import union_by_name
from parcelscope.operators.staging import broadcast_if_small, materialize

BLOCK_KEYS = ["file", "block"]

QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
# A quote within an unquoted field is a literal character.
FIELD_PATTERN = rf'(?:{QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+'
UNCLOSED_QUOTE_PATTERN = rf"\A(?:{FIELD_PATTERN},)*+{QUOTED_PREFIX_PATTERN}\z"
MID_FIELD_QUOTE_PATTERN = rf'\A{QUOTED_PREFIX_PATTERN}"(?!,|\r?\z)'


def read_records(spark: SparkSession, path: str) -> tuple[str | None, DataFrame]:
    """Read a file or folder, returning its header and each `record_line` with its `file`.

    Line endings are stripped. Everything after a file's first line is data, including blank lines
    and repeated headers. The header is None for an empty export.
    """
    text = F.col("text")
    in_first_block = F.col("block") == 0
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("text"),
    )
    first_line = lines.filter(in_first_block).first()
    header = first_line.text.removesuffix("\r") if first_line else None
    is_header = _strip_line_ending(text) == header
    file_stats = materialize(
        lines.groupBy("file").agg(
            F.min_by(is_header, F.when(in_first_block, F.col("serial"))).alias(
                "has_header"
            ),
            F.count_if(is_header).alias("headers"),
            F.bool_or(ends_inside_quotes(text)).alias("spans_lines"),
        )
    )
    mismatched_file, is_multiline = file_stats.agg(
        F.min(F.when(~F.col("has_header"), F.col("file"))), F.bool_or("spans_lines")
    ).first()
    if mismatched_file:
        raise ValueError(f"{mismatched_file} lacks the header of its folder: {header}")
    if is_multiline:
        records = _assemble_multiline_records(lines)
    else:
        # Drop every line matching the header, then restore all but one per file to avoid a sort.
        header_copies = F.array_repeat(
            F.lit(header).cast("string"), F.col("headers").cast("int") - 1
        )
        repeated_headers = file_stats.select(
            "file", F.explode(header_copies).alias("text")
        )
        records = union_by_name([lines.filter(~is_header), repeated_headers])
    return header, records.select("file", _strip_line_ending(text).alias("record_line"))


def ends_inside_quotes(text: Column) -> Column:
    """Check whether `text`, parsed from the start of a record, ends in an unclosed quoted field."""
    return text.contains('"') & text.rlike(UNCLOSED_QUOTE_PATTERN)


def _strip_line_ending(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records, first within each block and then across block boundaries."""
    is_complete = ~F.col("starts_inside") & ~F.col("ends_inside")
    lines = _with_quote_state(lines)
    within_blocks = _merge_record_fragments(lines.filter(~is_complete), BLOCK_KEYS)
    across_blocks = _merge_record_fragments(
        within_blocks.filter(~is_complete), ["file"]
    )
    return union_by_name(
        [lines.filter(is_complete), within_blocks.filter(is_complete), across_blocks]
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Return the lines after the header with their `position` and start and end quote states."""
    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("serial")
    file_window = Window.partitionBy("file").orderBy("block")
    with_open_quote = F.concat(F.lit('"'), "text")
    # A line's effect on a previously opened quote: true if it closes the quote, false if the quote
    # is invalid because it closes mid-field, and null if it remains unresolved.
    closes_quote = F.when(with_open_quote.rlike(MID_FIELD_QUOTE_PATTERN), False).when(
        ~F.col("from_inside"), True
    )
    transitions = lines.withColumns(
        {
            "from_outside": ends_inside_quotes(F.col("text")),
            "from_inside": ends_inside_quotes(with_open_quote),
        }
    ).withColumn("closes", closes_quote)
    # Initially assume that quotes still open at the end of a block close in a later block.
    transitions = _ignore_stray_quotes(
        transitions, BLOCK_KEYS, "serial", undecided=True
    )
    candidate_states = F.struct("from_outside", "from_inside", "closes_later")
    line_states = materialize(
        _accumulate_quote_state(transitions, block_window).withColumns(
            {
                "after": candidate_states,
                "before": F.lag(candidate_states).over(block_window),
            }
        )
    )
    block_transitions = line_states.groupBy(*BLOCK_KEYS).agg(
        *[
            F.max_by(name, "serial").alias(name)
            for name in ("from_outside", "from_inside")
        ],
        F.min_by("closes", F.when(F.col("closes").isNotNull(), F.col("serial"))).alias(
            "closes"
        ),
    )
    block_transitions = _ignore_stray_quotes(
        block_transitions, ["file"], "block", undecided=False
    )
    block_states = _accumulate_quote_state(block_transitions, file_window).select(
        *BLOCK_KEYS,
        F.lag("from_outside", default=False).over(file_window).alias("block_inside"),
        F.coalesce("closes_later", F.lit(False)).alias("later_block_closes"),
    )

    def resolve_state(column_name: str) -> Column:
        states = F.col(column_name)
        in_quotes = F.when(F.col("block_inside"), states["from_inside"]).otherwise(
            states["from_outside"]
        )
        return in_quotes & F.coalesce(states["closes_later"], "later_block_closes")

    is_block_start = F.col("before").isNull()
    starts_inside = F.when(is_block_start, F.col("block_inside")).otherwise(
        resolve_state("before")
    )
    return (
        line_states.filter(~(is_block_start & (F.col("block") == 0)))
        .join(broadcast_if_small(block_states), BLOCK_KEYS)
        .select(
            *BLOCK_KEYS,
            "text",
            F.struct("block", "serial").alias("position"),
            starts_inside.alias("starts_inside"),
            resolve_state("after").alias("ends_inside"),
        )
    )


def _ignore_stray_quotes(
    transitions: DataFrame, partition_by: Sequence[str], order_by: str, undecided: bool
) -> DataFrame:
    """Keep a quote open only if the next transition that resolves it is a valid close.

    `undecided` is the default when no later transition in the partition resolves the quote.
    """
    lookahead_window = (
        Window.partitionBy(*partition_by)
        .orderBy(F.desc(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    may_stay_open = F.coalesce("closes_later", F.lit(undecided))
    transitions = transitions.withColumn(
        "closes_later", F.last("closes", ignorenulls=True).over(lookahead_window)
    )
    return transitions.withColumns(
        {name: F.col(name) & may_stay_open for name in ("from_outside", "from_inside")}
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state from per-row transitions (a prefix scan).

    `from_outside` and `from_inside` indicate whether a row ends inside quotes for each initial
    state. A transition preserves, toggles or resets the state, so the result depends only on the
    last reset and the parity of the toggles since.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggle_parity = F.col("flipped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != toggle_parity),
        ignorenulls=True,
    ).over(running_window)
    return (
        transitions.withColumn(
            "flipped",
            F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumns(
            {
                "from_outside": F.coalesce(last_reset, F.lit(False)) != toggle_parity,
                "from_inside": F.coalesce(last_reset, F.lit(True)) != toggle_parity,
            }
        )
        .drop("flipped")
    )


def _merge_record_fragments(
    fragments: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Concatenate each fragment with its continuations, producing complete or partial records."""
    running_window = Window.partitionBy(*partition_by).orderBy("position")
    sorted_texts = F.sort_array(F.collect_list(F.struct("position", "text")))["text"]
    return (
        fragments.withColumn(
            "record", F.count_if(~F.col("starts_inside")).over(running_window)
        )
        .groupBy(*partition_by, "record")
        .agg(
            F.array_join(sorted_texts, "\n").alias("text"),
            F.min("position").alias("position"),
            F.bool_and("starts_inside").alias("starts_inside"),
            F.bool_and("ends_inside").alias("ends_inside"),
        )
    )
