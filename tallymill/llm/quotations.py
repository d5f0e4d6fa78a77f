"""Reconstruct conversations from mailing lists and forums by inferring reply links from quoted text.

Each sentence is normalised, hashed and tagged with its quote level. Quoted hashes are joined to their source messages
(*writers*). A reply's parent is the writer with the greatest total matched length at the lowest matching quote level.

Two pruning rules prevent a join explosion on frequent sentences without changing the result. First, quoted sentences
generate candidates in ascending order of frequency, until the remaining length cannot match the best score so far.
Second, a writer's *tail* at a sentence is that sentence plus the writer's more frequent ones. Among writers with the
same tail, only the latest can be the parent without also matching a rarer quoted sentence.

Quoted text is shuffled only as hashes. A thread that fits in one task is shuffled once, then linked and output by that
task. Larger threads use distributed sentence-level joins. Both paths produce the same rows.
"""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    format_string,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tallymill.llm.chunks import CHUNK_SIZE, apply_chunked_udf, with_struct_fields
from tallymill.workspace import scratch_table, materialise

# ChatML message template.
MESSAGE_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"
# Maximum size of a thread linked in a single task, and the estimated per-message overhead on top of its text.
TASK_BYTES = 32 * 1024 * 1024
MESSAGE_BYTES = 256
# To limit skew in large threads, a sentence's occurrences are partitioned into blocks of this many messages.
BLOCK_MESSAGES = 1024

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
# Attribution phrases that mail clients put before a quotation, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b")
_SENTENCE_BREAK = re.compile(r"[.!?…]\s|[。！？]|\n[ \t\r]*\n")
_WORD = re.compile(r"\w+")
_PARSED_TYPE = (
    "text string, passages array<struct<level: int, hash: bigint, length: int>>"
)


def link_replies(messages: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Link ``messages`` into linear reply chains (conversations) and strip the quoted text.

    ``conv_id`` identifies the thread (or mailing list or board) within which quotations are matched, and ``turn`` is
    the posting order. The result has ``conv_id``, ``turn``, ``role``, the unquoted ``text`` and the parent's turn as
    ``reply_to``. The earliest reply continues its parent's ``conversation`` at the next ``position``. Later replies,
    and messages that quote no earlier message, each start a new conversation at position 0.

    A quoted sentence matches every earlier message that contains it unquoted. Ties go to the latest message. Duplicate
    rows are dropped, and messages with the same turn are ordered by hash. Null ``conv_id`` values form one thread, a
    null ``turn`` sorts first, and null text is treated as empty. Other columns are ignored.

    Threads larger than ``task_bytes`` or the average shuffle partition size are linked eagerly.
    """
    small_df, large_df = _parse_and_split_by_size(messages, task_bytes)
    linked = _link_in_partitions(small_df, list, _linked_schema(small_df))
    return linked if large_df is None else linked.unionByName(_link_by_joins(large_df))


def build_reply_chats(
    messages: DataFrame, part_messages: int = 64, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Combine ``link_replies`` and ``build_transcripts``, avoiding a second shuffle for threads that fit in a task."""
    small_df, large_df = _parse_and_split_by_size(messages, task_bytes)
    schema = build_transcripts(
        messages.sparkSession.createDataFrame([], _linked_schema(small_df)),
        part_messages,
    ).schema
    chats = _link_in_partitions(
        small_df,
        lambda linked: _build_thread_transcripts(linked, part_messages),
        schema,
    )
    return (
        chats
        if large_df is None
        else chats.unionByName(
            build_transcripts(_link_by_joins(large_df), part_messages)
        )
    )


def build_transcripts(linked: DataFrame, part_messages: int = 64) -> DataFrame:
    """Render ``link_replies`` output as ``chat`` text, one row per ``part`` of at most ``part_messages`` messages.

    ``turns`` lists the part's turns, and ``reply_to`` is the parent of the first one. Null roles become ``unknown``.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be at least 1")
    rendered = format_string(
        MESSAGE_FORMAT, coalesce("role", lit(UNKNOWN_ROLE)), "text"
    ).alias("rendered")
    parts = linked.groupBy(
        "conversation", expr(f"position div {part_messages}").alias("part")
    ).agg(
        sort_array(
            collect_list(struct("position", "turn", "reply_to", rendered))
        ).alias("messages")
    )
    return parts.select(
        "conversation.conv_id",
        col("conversation.turn").alias("opening_turn"),
        "part",
        col("messages")[0]["reply_to"].alias("reply_to"),
        col("messages.turn").alias("turns"),
        array_join("messages.rendered", "").alias("chat"),
    )


def split_quote_blocks(text: str) -> list[tuple[int, str]]:
    """Split ``text`` into ``(quote level, block)`` pairs, stripping ``>`` prefixes and attribution lines."""
    content_lines, next_level = [], 0
    for line in reversed(text.split("\n")):
        prefix = _QUOTE_PREFIX.match(line)[0]
        level, content = prefix.count(">"), line[len(prefix) :]
        if not (
            level < next_level
            and content.rstrip().endswith(":")
            and _ATTRIBUTION.search(content)
        ):
            content_lines.append((level, content))
        if content.strip():
            next_level = level
    blocks = groupby(reversed(content_lines), key=lambda line: line[0])
    return [
        (level, "\n".join(content for _, content in lines)) for level, lines in blocks
    ]


def _iter_normalised_sentences(block: str) -> Iterator[str]:
    """Normalise each sentence to its words, so that matching ignores line wrapping, case and punctuation."""
    sentences = _SENTENCE_BREAK.split(block)
    return filter(
        None,
        (
            " ".join(_WORD.findall(unicodedata.normalize("NFKC", part).casefold()))
            for part in sentences
        ),
    )


def _parse_messages(texts: pa.Array) -> list[list]:
    unquoted_texts, passages = [], []
    for text in texts.fill_null("").to_pylist():
        blocks = split_quote_blocks(text)
        unquoted_texts.append(
            "\n".join(
                block.strip("\r\n")
                for level, block in blocks
                if level == 0 and block.strip()
            )
        )
        sentences = dict.fromkeys(
            (level, sentence)
            for level, block in blocks
            for sentence in _iter_normalised_sentences(block)
        )
        passages.append(
            [
                (level, xxh64_intdigest(sentence.encode()) - 2**63, len(sentence))
                for level, sentence in sentences
            ]
        )
    return [unquoted_texts, passages]


def _parse_and_split_by_size(
    messages: DataFrame, task_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``id``, ``role``, unquoted ``text`` and ``passages`` for small threads and for large ones (or None)."""
    message_id = struct(
        "conv_id", "turn", xxhash64(isnull("role"), "role", "text").alias("digest")
    )
    utf8_cols = [make_valid_utf8(name).alias(name) for name in ("role", "text")]
    # Wrap conv_id in a struct to get a null-safe join key.
    keyed = messages.select(
        struct("conv_id").alias("list"), message_id.alias("id"), *utf8_cols
    )

    def parse(df: DataFrame) -> DataFrame:
        return with_struct_fields(
            df.drop("list"), apply_chunked_udf(_parse_messages, "text", _PARSED_TYPE)
        )

    size = F.sum(coalesce(octet_length("text"), lit(0)) + MESSAGE_BYTES).alias("size")
    with scratch_table(keyed.groupBy("list").agg(size)) as sizes:
        num_partitions = int(
            messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total_size, max_size = (
            value or 0 for value in sizes.agg(F.sum("size"), F.max("size")).first()
        )
        size_limit = min(task_bytes, total_size // num_partitions)
        if max_size <= size_limit:
            return parse(keyed), None
        # Materialise for size statistics, so Spark broadcasts the table if and only if there are few large threads.
        large_threads = materialise(
            sizes.where(col("size") > size_limit).select("list")
        )
    return parse(keyed.join(large_threads, "list", "left_anti")), parse(
        keyed.join(large_threads, "list", "left_semi")
    )


def _linked_schema(parsed: DataFrame) -> StructType:
    link_cols = (
        col("id.turn").alias("reply_to"),
        col("id").alias("conversation"),
        expr("0L AS position"),
    )
    return parsed.select(
        "id.conv_id", "id.turn", "role", "text", *link_cols
    ).schema.toNullable()


def _link_in_partitions(
    parsed: DataFrame,
    build_rows: Callable[[list[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Link each thread and apply ``build_rows`` to its messages. Each task processes one thread at a time."""
    arrow_schema = to_arrow_schema(schema)

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for _, posts in groupby(
            _iter_posts(batches), key=lambda post: post["id"]["conv_id"]
        ):
            linked = _link_thread(posts)
            rows += build_rows(linked)
            size += sum(len(message["text"]) + MESSAGE_BYTES for message in linked)
            if size >= CHUNK_SIZE:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_df = parsed.repartition("id.conv_id").sortWithinPartitions(
        "id.conv_id", "id.turn", "id.digest"
    )
    return sorted_df.mapInArrow(link_partition, schema)


def _iter_posts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield parsed messages as dicts, with passages as ``(level, hash, length)`` tuples."""
    for batch in batches:
        passages = zip(
            *(
                field.to_numpy().tolist()
                for field in batch["passages"].flatten().flatten()
            )
        )
        for post, count in zip(
            batch.drop_columns("passages").to_pylist(),
            batch["passages"].value_lengths().tolist(),
        ):
            yield post | {"passages": list(islice(passages, count))}


def _link_thread(posts: Iterable[dict]) -> list[dict]:
    """Deduplicate and link the messages of one thread. ``posts`` must be in posting order."""
    unique_posts = [
        next(duplicates)
        for _, duplicates in groupby(posts, key=lambda post: post["id"])
    ]
    linked, seen_parents = [], set()
    for post, parent in zip(
        unique_posts, _find_thread_parents([post["passages"] for post in unique_posts])
    ):
        message_id = post["id"]
        link_fields = {"reply_to": None, "conversation": message_id, "position": 0}
        if parent is not None:
            link_fields["reply_to"] = linked[parent]["turn"]
            if parent not in seen_parents:
                seen_parents.add(parent)
                link_fields.update(
                    conversation=linked[parent]["conversation"],
                    position=linked[parent]["position"] + 1,
                )
        linked.append(
            message_id | {"role": post["role"], "text": post["text"]} | link_fields
        )
    return linked


def _find_thread_parents(
    messages: list[list[tuple[int, int, int]]],
) -> Iterator[int | None]:
    """Yield each message's parent index (or None) by hash-joining its quoted passages to earlier sentences."""
    quoted = {
        digest for passages in messages for level, digest, _ in passages if level > 0
    }
    authored = [
        {digest for level, digest, _ in passages if level == 0} & quoted
        for passages in messages
    ]
    counts = Counter(digest for digests in authored for digest in digests)
    # Inverted index: sentence hash -> tail hash -> latest writer, in posting order.
    writers: dict[int, dict[int, int]] = defaultdict(dict)

    def sort_by_frequency(digests: Iterable[int]) -> list[int]:
        return sorted(digests, key=lambda digest: (counts[digest], digest))

    def find_best_match(lengths: dict[int, int]) -> int:
        best = (0, -1)
        upper_bound = sum(lengths.values())
        scored = set()
        for digest in sort_by_frequency(lengths):
            for writer in reversed(writers[digest].values()):
                if (upper_bound, writer) <= best:
                    break
                if writer not in scored:
                    scored.add(writer)
                    best = max(
                        best,
                        (
                            sum(
                                lengths[shared]
                                for shared in lengths.keys() & authored[writer]
                            ),
                            writer,
                        ),
                    )
            upper_bound -= lengths[digest]
        return best[1]

    for index, passages in enumerate(messages):
        lengths_by_level, tail_hash = defaultdict(dict), 0
        for level, digest, length in passages:
            if level > 0 and digest in writers:
                lengths_by_level[level][digest] = length
        yield (
            find_best_match(lengths_by_level[min(lengths_by_level)])
            if lengths_by_level
            else None
        )
        for digest in reversed(sort_by_frequency(authored[index])):
            tail_hash ^= digest
            writers[digest].pop(tail_hash, None)
            writers[digest][tail_hash] = index


def _build_thread_transcripts(linked: list[dict], part_messages: int) -> Iterator[dict]:
    """Yield the ``build_transcripts`` rows for one thread. Posting order matches position order in a conversation."""
    parts = defaultdict(list)
    for message in linked:
        parts[
            *message["conversation"].values(), message["position"] // part_messages
        ].append(message)
    for (conv_id, opening_turn, _, part), messages in parts.items():
        roles = [
            UNKNOWN_ROLE if message["role"] is None else message["role"]
            for message in messages
        ]
        yield {
            "conv_id": conv_id,
            "opening_turn": opening_turn,
            "part": part,
            "reply_to": messages[0]["reply_to"],
            "turns": [message["turn"] for message in messages],
            "chat": "".join(
                MESSAGE_FORMAT % (role, message["text"])
                for role, message in zip(roles, messages)
            ),
        }


def _link_by_joins(parsed: DataFrame) -> DataFrame:
    """Link threads of any size using distributed joins. Only hashes and ids are shuffled until the final joins."""
    parsed = materialise(parsed)
    replies = materialise(_find_reply_parents(parsed))
    positions = _places(replies.groupBy("parent").agg(F.min("id").alias("id")))
    linked = (
        parsed.drop("passages")
        .dropDuplicates(["id"])
        .join(replies, "id", "left")
        .join(positions, "id", "left")
    )
    return linked.select(
        "id.conv_id",
        "id.turn",
        "role",
        "text",
        col("parent.turn").alias("reply_to"),
        coalesce("top", "id").alias("conversation"),
        coalesce("position", lit(0)).alias("position"),
    )


def _find_reply_parents(parsed: DataFrame) -> DataFrame:
    """Find the ``parent`` of each reply. Intermediate steps use ``number``, a surrogate key that preserves id order."""
    sorted_df = parsed.select("id", "passages").dropDuplicates(["id"]).orderBy("id")
    numbered = materialise(
        sorted_df.withColumn("number", monotonically_increasing_id())
    )
    passages = numbered.select("id", "number", inline("passages")).withColumn(
        "key", struct("id.conv_id", "hash")
    )
    authored = passages.where("level = 0").select("key", col("number").alias("writer"))
    quoted = materialise(_direct_quotations(passages, authored))
    initial_scores = materialise(
        _score_candidates(_find_initial_candidates(quoted, authored), quoted, authored)
    )
    # The latest message that matches the entire quotation is optimal, so only partial matches need more candidates.
    unresolved = materialise(
        quoted.join(
            initial_scores.where("score < whole").select("number", "score"), "number"
        )
    )
    scores = (
        initial_scores
        if unresolved.isEmpty()
        else initial_scores.union(
            _score_candidates(
                _find_competing_candidates(unresolved, authored), unresolved, authored
            )
        )
    )
    best = scores.groupBy("number").agg(
        F.max(struct("score", "writer"))["writer"].alias("writer")
    )
    ids = numbered.select("number", "id")
    return (
        best.join(ids, "number")
        .join(ids.toDF("writer", "parent"), "writer")
        .select("id", "parent")
    )


def _direct_quotations(passages: DataFrame, authored: DataFrame) -> DataFrame:
    """Return each message's quoted sentences that have an earlier writer, at the lowest quote level with a match.

    ``whole`` is their total length, and ``reach`` is the cumulative length of a sentence and the more frequent ones.
    """
    counts = authored.groupBy("key").agg(
        F.count("*").alias("writers"), F.min("writer").alias("earliest")
    )
    matched = (
        passages.drop("id", "hash")
        .where("level > 0")
        .join(materialise(counts), "key")
        .where("earliest < number")
    )
    message_window = Window.partitionBy("number")
    direct = matched.withColumn("lowest", F.min("level").over(message_window)).where(
        "level = lowest"
    )
    lengths = {
        "whole": F.sum("length").over(message_window),
        "reach": F.sum("length").over(_cumulative_frequency_window("number")),
    }
    return direct.drop("level", "lowest").withColumns(lengths)


def _cumulative_frequency_window(partition_col: str) -> WindowSpec:
    window = Window.partitionBy(partition_col).orderBy(
        desc("writers"), desc("key.hash")
    )
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _find_initial_candidates(quoted: DataFrame, authored: DataFrame) -> DataFrame:
    """Find the latest preceding ``writer`` of each quotation's rarest sentence."""
    rarest = quoted.where("reach = whole")
    multi_writer = rarest.where("writers > 1")
    writers = materialise(
        authored.join(materialise(multi_writer.select("key").distinct()), "key")
    )
    single_writer = rarest.where("writers = 1").select(
        "number", col("earliest").alias("writer")
    )
    return single_writer.union(_find_latest_writers(multi_writer, writers, ["key"]))


def _find_competing_candidates(unresolved: DataFrame, authored: DataFrame) -> DataFrame:
    """Find the latest preceding ``writer`` per tail, for sentences whose upper bound is at least the current ``score``."""
    writers = authored.join(
        materialise(unresolved.select("key", "writers").distinct()), "key"
    )
    writers = materialise(
        writers.withColumn(
            "tail", bit_xor("key.hash").over(_cumulative_frequency_window("writer"))
        )
    )
    tails = materialise(
        writers.groupBy("key", "tail").agg(F.min("writer").alias("since"))
    )
    probes = (
        unresolved.where("reach >= score").join(tails, "key").where("since < number")
    )
    return _find_latest_writers(probes, writers, ["key", "tail"]).distinct()


def _find_latest_writers(
    probes: DataFrame, authored: DataFrame, keys: list[str]
) -> DataFrame:
    """As-of join each row of ``probes`` on ``keys`` to the latest ``writer`` strictly before its ``number``."""

    def previous_writer(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.max("writer").over(window)

    occurrences = authored.select(*keys, col("writer").alias("number"), "writer")
    occurrences = occurrences.unionByName(
        probes.select(*keys, "number"), allowMissingColumns=True
    )
    occurrences = occurrences.withColumn("block", expr(f"number div {BLOCK_MESSAGES}"))
    blocks = occurrences.groupBy(*keys, "block").agg(F.max("writer").alias("writer"))
    carryover = blocks.select(
        *keys, "block", previous_writer("block", *keys).alias("carried")
    )
    latest = coalesce(previous_writer("number", *keys, "block"), "carried")
    matches = (
        occurrences.join(carryover, [*keys, "block"])
        .withColumn("latest", latest)
        .where("writer IS NULL")
    )
    return matches.select("number", col("latest").alias("writer"))


def _score_candidates(
    candidates: DataFrame, quoted: DataFrame, authored: DataFrame
) -> DataFrame:
    """Compute each candidate's ``score``: the total length of the quoted sentences found in its unquoted text."""
    candidate_quotes = candidates.join(
        quoted.select("number", "key.hash", "length", "whole"), "number"
    )
    matches = candidate_quotes.join(
        authored.select("writer", "key.hash"), ["writer", "hash"]
    )
    return matches.groupBy("number", "writer", "whole").agg(
        F.sum("length").alias("score")
    )


def _places(edges: DataFrame) -> DataFrame:
    """Compute each message's chain root (``top``) and depth (``position``) by pointer jumping.

    Each iteration doubles the distance covered. Unresolved rows all point to different messages, so there is no skew.
    """
    positions = edges.select(
        "id", col("parent").alias("top"), lit(1).cast("bigint").alias("position")
    )
    positions = materialise(positions.withColumn("arrived", lit(False)))
    while not (unresolved := positions.where("NOT arrived")).isEmpty():
        ancestors = positions.toDF("top", "next_top", "distance", "next_arrived")
        updated = unresolved.join(ancestors, "top", "left").select(
            "id",
            coalesce("next_top", "top"),
            col("position") + coalesce("distance", lit(0)),
            coalesce("next_arrived", lit(True)),
        )
        positions = materialise(positions.where("arrived").union(updated))
    return positions.drop("arrived")
