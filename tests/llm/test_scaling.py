"""Test the query plans and skew handling of the corpus operators. All texts are synthetic."""

import random

import numpy as np
import pytest

from tallymill.llm import (
    bpe,
    decontamination,
    isolation,
    licenses,
    quality,
    simhash,
    toxicity,
)
from tallymill.llm.chunks import ARROW_BATCH_BYTES_CONF
from tallymill.llm.interleaving import assign_shards
from tallymill.llm.quotations import link_replies
from tallymill.llm.settings import RANK_FILE
from tallymill.llm.sums import sum_over_batches
from tallymill.llm.tables import SCHEMAS
from tallymill.llm.text_statistics import text_statistics
from tallymill.session import overridden
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialise
from tests.llm.support import make_documents, make_labels, prose
from tests.support import (
    measure_max_task_shuffle_rows,
    get_executed_plan,
    collect_sorted_rows,
)

ROW_COUNT = 6000
DUPLICATE_TEXT = "one two three four five six seven eight nine ten"
# Lower the thresholds so that Spark plans this small dataset like a large table.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.files.minPartitionNum": "8",
}


def test_filtering_and_encoding_use_one_python_eval_and_no_shuffle(spark):
    docs = materialise(make_documents(spark, [DUPLICATE_TEXT, "a"]))
    labels = make_labels(spark, {0: 1, 1: 0})
    stats_df = docs.select("doc_id", text_statistics("text").alias("statistics"))
    for result_df in (
        quality.drop_low_quality(
            docs, quality.fit_quality_model(stats_df, labels), 0.7
        ),
        isolation.drop_anomalies(docs, isolation.fit_quality_rules(stats_df, labels)),
        toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, labels), 0.7),
        docs.withColumn(
            "ids", bpe.encode("text", bpe.load_vocabulary(RANK_FILE))
        ).filter("size(ids) > 1"),
        docs.withColumn("found", licenses.find_licenses("text")).filter(
            "size(found) = 0"
        ),
    ):
        assert get_executed_plan(result_df).count(
            "ArrowEvalPython"
        ) == 1 and "Exchange" not in get_executed_plan(result_df)
    decontaminated_df = decontamination.drop_contaminated(
        docs, create_local_df(spark, [(0, DUPLICATE_TEXT)], SCHEMAS["benchmark"])
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(decontaminated_df)


def test_arrow_batches_are_small_unless_overridden_in_session(spark):
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat('a', 10000) AS text"
    )

    def count_batches():
        return sum_over_batches(texts_df, lambda batch: np.ones(1), (1,))[0]

    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    assert count_batches() == 5
    with overridden(spark, {ARROW_BATCH_BYTES_CONF: "64m"}):
        assert count_batches() == 1


def test_dropping_few_near_duplicates_does_not_shuffle_texts(spark):
    deduplicated_df = simhash.drop_near_duplicates(
        materialise(make_documents(spark, [DUPLICATE_TEXT, "a", DUPLICATE_TEXT]))
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,)]


@pytest.fixture(scope="module")
def hot_docs(spark):
    """Return a skewed corpus in which a third of the rows share the same text and source."""
    rng = random.Random(14)
    rows = [
        (i, prose(rng, 10), f"s{i % 50}") if i % 3 else (i, DUPLICATE_TEXT, "hot")
        for i in range(ROW_COUNT)
    ]
    return materialise(
        create_local_df(
            spark, rows, "doc_id bigint, text string, source string"
        ).repartition(8)
    )


def leaks(docs):
    return decontamination.measure_contamination(
        docs,
        create_local_df(docs.sparkSession, [(0, DUPLICATE_TEXT)], SCHEMAS["benchmark"]),
    )


def replies_to_the_first(docs):
    quoted_text_expr = "if(source = 'hot' AND doc_id > 0, '> ' || text, text) AS text"
    return link_replies(
        docs.selectExpr(
            "1 AS conv_id", "doc_id AS turn", "source AS role", quoted_text_expr
        )
    )


@pytest.mark.parametrize(
    "operator",
    [simhash.near_duplicate_groups, assign_shards, leaks, replies_to_the_first],
)
def test_hot_key_is_not_shuffled_to_a_single_task(spark, hot_docs, operator):
    with overridden(spark, CLUSTER_SETTINGS):
        assert (
            0
            < measure_max_task_shuffle_rows(spark, lambda: operator(hot_docs).toArrow())
            < ROW_COUNT / 6
        )


def test_segment_count_grows_with_corpus_size():
    segment_counts = [
        simhash._choose_segment_count(corpus_size, 2)
        for corpus_size in (10**3, 10**6, 10**9, 10**11)
    ]
    assert (
        segment_counts == sorted(set(segment_counts))
        and segment_counts[0] == 1
        and segment_counts[-1] <= simhash.MAX_SEGMENTS
    )
