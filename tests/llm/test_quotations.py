"""Test quote-based reply linking on threads with a known structure. All messages are synthetic."""

import random
import textwrap

import pytest

from tallymill.llm import quotations
from tallymill.llm.quotations import (
    link_replies,
    split_quote_blocks,
    build_reply_chats,
    build_transcripts,
)
from tallymill.llm.tables import SCHEMAS
from tallymill.session import overridden
from tallymill.sources.tables import create_local_df
from tests.llm.support import make_long_text, prose, add_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def make_messages(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["conversations"])


@pytest.fixture(params=[1, 8], ids=["in one task", "spread out"])
def either_way(spark, request):
    """Run with 1 shuffle partition, where every mailing list fits in one task, and with 8, where few do."""
    with overridden(spark, {"spark.sql.shuffle.partitions": str(request.param)}):
        yield


def test_splits_by_quote_depth_and_drops_attribution_lines():
    text = "Bo wrote:\r\n\r\n> Al wrote:\n>> first\n> > line\n> second\nShe wrote:\nmine > yours"
    assert split_quote_blocks(text) == [
        (0, "\r"),
        (2, " first\n line"),
        (1, " second"),
        (0, "She wrote:\nmine > yours"),
    ]


@pytest.mark.usefixtures("either_way")
def test_builds_expected_transcripts_for_known_thread(spark):
    messages = [
        (1, 10, "user", "Hello all. Why is the build red?"),
        (1, 20, "user", "Unrelated: lunch?"),
        (1, 30, "assistant", "A flaky test.\n\nAl wrote:\n> WHY is the\n> build red"),
        (
            1,
            40,
            "user",
            ">> Hello all. Why is the build red?\n> A flaky test.\nWhich one?",
        ),
        (
            1,
            50,
            "assistant",
            "> Hello all.\nHi.\n> Why is the build red?\nIt is green now.",
        ),
        (1, 60, "user", ">> Unrelated: lunch?\n> A reply that was lost.\nNoon."),
        (2, 70, "user", "> A flaky test.\nAnother list."),
    ]
    chats = build_transcripts(
        link_replies(make_messages(spark, messages)), part_messages=2
    )
    assert collect_sorted_rows(chats.drop("chat")) == [
        (1, 10, 0, None, [10, 30]),
        (1, 10, 1, 30, [40]),
        (1, 20, 0, None, [20, 60]),
        (1, 50, 0, 10, [50]),
        (2, 70, 0, None, [70]),
    ]
    assert collect_sorted_rows(chats.filter("opening_turn IN (20, 50)"), "chat") == [
        ("<|im_start|>assistant\nHi.\nIt is green now.<|im_end|>\n",),
        (
            "<|im_start|>user\nUnrelated: lunch?<|im_end|>\n<|im_start|>user\nNoon.<|im_end|>\n",
        ),
    ]


@pytest.mark.usefixtures("many_partitions", "either_way")
def test_recovers_deep_reply_tree_from_rewrapped_quotes_with_shared_footer(spark):
    rng = random.Random(12)
    bodies = []
    messages = []
    thread_positions = []
    seen_parents = set()
    expected = []
    for turn in range(300):
        parent = (
            None
            if turn == 0
            else (
                turn - 1
                if turn < 40
                else rng.choice([0, turn - 1, rng.randrange(turn)])
            )
        )
        bodies.append(prose(rng, 30) + "\nSent from my phone.")
        quote = (
            ""
            if parent is None
            else textwrap.indent(textwrap.fill(bodies[parent], 40), "> ") + "\n"
        )
        messages.append((1, turn, "user", quote + bodies[turn]))
        starts_thread = parent is None or parent in seen_parents
        thread_positions.append(
            (turn, 0)
            if starts_thread
            else (thread_positions[parent][0], thread_positions[parent][1] + 1)
        )
        seen_parents.add(parent)
        expected.append((turn, bodies[turn], parent, *thread_positions[turn]))
    linked_df = link_replies(make_messages(spark, messages).repartition(4))
    assert (
        collect_sorted_rows(
            linked_df,
            "turn",
            "text",
            "reply_to",
            linked_df.conversation.turn,
            "position",
        )
        == expected
    )


@pytest.mark.usefixtures("either_way")
def test_long_shared_footer_counts_toward_every_candidate_parent(spark):
    footer = "This list is run by volunteers " * 7
    messages = [
        (1, 0, "user", f"Hello.\n{footer}"),
        (1, 5, "user", f"Use v2.\n{footer}"),
        (1, 6, "user", f"> Use v2.\n> {footer}\nThanks.\n{footer}"),
        (1, 7, "user", f"> Hello.\n> {footer}\nRare."),
        (
            1,
            8,
            "user",
            f"> Rare.\n> {footer}\nThe rarest sentence is not in the most quoted message.",
        ),
    ]
    linked_df = link_replies(make_messages(spark, messages))
    assert collect_sorted_rows(linked_df, "turn", "reply_to") == [
        (0, None),
        (5, None),
        (6, 5),
        (7, 0),
        (8, 6),
    ]


@pytest.mark.usefixtures("either_way")
def test_parents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(quotations, "BLOCK_MESSAGES", 16)
    rng = random.Random(3)
    unquoted_sentences = []
    messages = []
    expected = []
    sentences = [f"s{i}" + "x" * rng.choice([0, 3, 40]) for i in range(150)]
    weights = [1 / (i + 1) for i in range(150)]
    for turn in range(400):
        sentences_by_depth = [
            set(rng.choices(sentences, weights, k=rng.randrange(7))) for _ in range(3)
        ]
        text = "\n".join(
            f"{'>' * depth}{line}."
            for depth, lines in enumerate(sentences_by_depth)
            for line in sorted(lines)
        )
        messages += [(1, turn, "user", text)] * rng.choice([1, 1, 2])
        overlaps = [
            (depth, sentences_by_depth[depth] & lines, candidate_turn)
            for depth in (1, 2)
            for candidate_turn, lines in enumerate(unquoted_sentences)
        ]
        scores = [
            (-depth, sum(map(len, lines)), candidate_turn)
            for depth, lines, candidate_turn in overlaps
            if lines
        ]
        expected.append((turn, max(scores)[-1] if scores else None))
        unquoted_sentences.append(sentences_by_depth[0])
    assert (
        collect_sorted_rows(
            link_replies(make_messages(spark, messages)), "turn", "reply_to"
        )
        == expected
    )


@pytest.mark.usefixtures("either_way")
def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    text = make_long_text() + " The very end."
    messages = [(None, None, None, text), (None, 1, "user", "> the very end\nYes")]
    messages += [(3, 0, "user", None), (3, 0, "system", "")]
    messages += [
        messages[1],
        (4, 0, "user", "> Not yet said.\nEarly"),
        (4, 1, "user", "Not yet said."),
    ]
    linked_df = link_replies(
        add_conflicting_columns(
            make_messages(spark, messages), "id", "parent", "position", "passages"
        )
    )
    assert_same_rows(
        collect_sorted_rows(linked_df.drop("conversation")),
        [
            (None, None, None, text, None, 0),
            (None, 1, "user", "Yes", None, 1),
            (3, 0, "user", "", None, 0),
            (3, 0, "system", "", None, 0),
            (4, 0, "user", "Early", None, 0),
            (4, 1, "user", "Not yet said.", None, 0),
        ],
    )
    assert (
        build_transcripts(linked_df)
        .filter("chat LIKE '<|im_start|>unknown%Yes<|im_end|>_'")
        .count()
        == 1
    )


def test_single_task_and_join_paths_return_same_rows(spark):
    """Use low-cardinality sentences, turns and roles so that ties, duplicate rows and self-quotes are common."""
    rng, messages = random.Random(5), []
    for conv_id, message_count in (
        (None, 40),
        (1, 150),
        *((conv_id, 8) for conv_id in range(2, 30)),
    ):
        for _ in range(message_count):
            lines = [
                ">" * rng.randrange(3) + f"Wörd {rng.randrange(message_count // 2)}."
                for _ in range(rng.randrange(6))
            ]
            turn = rng.choice([None, *range(message_count // 2)])
            role = rng.choice([None, "", "user"])
            messages += [
                (conv_id, turn, role, "\n".join(lines) or rng.choice([None, ""]))
            ] * rng.choice([1, 1, 2])
    messages_df = make_messages(spark, messages)

    def collect_sorted_dicts(df):
        return sorted(df.toArrow().to_pylist(), key=repr)

    with overridden(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        join_path_df = link_replies(messages_df, task_bytes=0)
        assert join_path_df.filter("position > 2").count() > 0
        assert collect_sorted_dicts(link_replies(messages_df)) == collect_sorted_dicts(
            join_path_df
        )
        expected_chats = collect_sorted_dicts(
            build_transcripts(join_path_df, part_messages=2)
        )
        for task_bytes in (10_000, 1_000_000):
            assert (
                collect_sorted_dicts(build_reply_chats(messages_df, 2, task_bytes))
                == expected_chats
            )


def test_small_mailing_lists_are_shuffled_once(spark):
    messages = [
        (conv_id, turn, "user", "> Hello.\nHello.")
        for conv_id in range(50)
        for turn in range(3)
    ]
    assert (
        get_executed_plan(build_reply_chats(make_messages(spark, messages))).count(
            "Exchange"
        )
        == 1
    )


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(build_transcripts(link_replies(make_messages(spark, []))))
        == []
    )
    assert collect_sorted_rows(build_reply_chats(make_messages(spark, []))) == []
