"""Read a large multi-line CSV file in parallel.

A task that starts mid-file cannot distinguish a record terminator from a line break inside a quoted field.
The file is therefore read as plain lines, which Spark can split, and processed in chunks:

1. Compute each chunk's ending quote state for both possible start states. ``from_outside`` and ``from_inside``
   indicate whether it ends inside quotes when it starts outside or inside them, respectively.
2. Combine these flags in file order to determine which chunks actually start inside quotes.
3. Split each chunk into records independently. Only the few records that span chunk boundaries are reassembled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from tallymill.workspace import checkpoint, materialise

CHUNK_LINES = 8192
POSITION_COLUMNS = ["split_start", "chunk_no"]
FILE_COLUMNS = ["source_file", "modified_at"]

# Matches quoted segments at the start of a field, or a literal quote later in the field.
QUOTING_PATTERN = r'(?<![^,\n])(?:"[^"]*+")++(?!")|(?<=[^,\n])"'
ALL_QUOTES_CLOSED = rf'\A(?:[^"]++|{QUOTING_PATTERN})*+\z'
RECORD_OR_REMAINDER = rf'(?!\r?\n)(?:(?:[^"\n]++|{QUOTING_PATTERN})*+\n|(?s:.+))'


def assemble_records(scan_df: DataFrame) -> DataFrame:
    """Assemble scanned lines into one row per ``record``, with ``source_file``, ``modified_at`` and ``is_header``."""
    chunks_df = checkpoint(_group_lines_into_chunks(scan_df))
    # Materialising the flags provides size statistics, so Spark broadcasts the table if and only if it is small.
    chunks_df = chunks_df.join(
        materialise(_compute_chunk_start_states(chunks_df)),
        ["source_file", *POSITION_COLUMNS],
    )
    ends_in_quotes = when(col("begins_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )

    piece = col("piece")
    is_first = col("piece_no") == 0
    is_continuation = col("begins_inside") & is_first
    is_fragment = is_continuation | (
        ends_in_quotes & (col("piece_no") == col("piece_count") - 1)
    )
    is_header = col("holds_header") & is_first
    complete_df = (
        _split_chunks_into_fragments(chunks_df)
        .filter(piece.isNotNull() & ~is_fragment)
        .withColumn("is_header", is_header)
    )

    fragment = (
        when(is_continuation, substr(piece, lit(2))).otherwise(piece).alias("fragment")
    )
    sorted_fragments = sort_array(collect_list(struct(*POSITION_COLUMNS, fragment)))[
        "fragment"
    ]
    reassembled_df = (
        _split_chunks_into_fragments(
            chunks_df.filter(col("begins_inside") | ends_in_quotes)
        )
        .filter(is_fragment)
        .withColumn(
            "record_no", count_if(~is_continuation).over(_file_order_window("piece_no"))
        )
        .groupBy(*FILE_COLUMNS, "record_no")
        .agg(
            array_join(sorted_fragments, "").alias("piece"),
            F.max(is_header).alias("is_header"),
        )
    )
    record = rtrim(piece, lit("\n")).alias("record")
    return complete_df.select(*FILE_COLUMNS, "is_header", record).unionByName(
        reassembled_df.select(*FILE_COLUMNS, "is_header", record)
    )


def _group_lines_into_chunks(scan_df: DataFrame) -> DataFrame:
    """Group consecutive lines into chunks of at most ``CHUNK_LINES``, with their ``text`` and quote state flags."""
    lines_df = scan_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("split_start"),
        # Assigned directly on a scan, these IDs follow line order within a split and are stable across task retries.
        struct(monotonically_increasing_id().alias("id"), "value").alias("line"),
    )
    text = concat(
        array_join(sort_array(collect_list("line"))["value"], "\n"), lit("\n")
    )
    return (
        lines_df.groupBy(
            *FILE_COLUMNS,
            "split_start",
            expr(f"line.id div {CHUNK_LINES}").alias("chunk_no"),
        )
        .agg(text.alias("text"))
        .withColumn("from_outside", ~col("text").rlike(ALL_QUOTES_CLOSED))
        .withColumn(
            "from_inside", ~_prepend_quote(col("text")).rlike(ALL_QUOTES_CLOSED)
        )
        .withColumn("has_content", col("text").rlike(r"[^\r\n]|\r\r"))
    )


def _compute_chunk_start_states(chunks_df: DataFrame) -> DataFrame:
    """Flag whether each chunk starts inside quotes (``begins_inside``) and contains the header (``holds_header``).

    A chunk preserves the quote state, toggles it, or resets it to a value independent of its start state. The state
    after a chunk is therefore the last reset value, inverted once for each toggle since that reset.
    """
    window = _file_order_window()
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_parity = col("swapped")
    base_state = last(
        when(from_outside == from_inside, from_outside != toggle_parity),
        ignorenulls=True,
    ).over(window)
    return (
        chunks_df.withColumn(
            "swapped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumn("ends_inside", coalesce(base_state, lit(False)) != toggle_parity)
        .select(
            "source_file",
            *POSITION_COLUMNS,
            lag("ends_inside", default=False).over(window).alias("begins_inside"),
            (col("has_content") & (count_if("has_content").over(window) == 1)).alias(
                "holds_header"
            ),
        )
    )


def _split_chunks_into_fragments(chunks_df: DataFrame) -> DataFrame:
    """Split each chunk at record boundaries. The first and last pieces may be partial records."""
    text = when(col("begins_inside"), _prepend_quote(col("text"))).otherwise(
        col("text")
    )
    return (
        chunks_df.withColumn(
            "pieces", regexp_extract_all(text, lit(RECORD_OR_REMAINDER), 0)
        )
        .withColumn("piece_count", size("pieces"))
        .select("*", posexplode_outer("pieces").alias("piece_no", "piece"))
    )


def _prepend_quote(text: Column) -> Column:
    """Prepend an opening quote so that ``text`` parses as the continuation of a quoted field."""
    return concat(lit('"'), text)


def _file_order_window(*extra_order_columns: str) -> WindowSpec:
    return Window.partitionBy("source_file").orderBy(
        *POSITION_COLUMNS, *extra_order_columns
    )
