"""Toxicity scoring of deobfuscated text.

The deobfuscation language model is fitted on the whole corpus, without labels. From a bounded sample of labelled
documents, Spark then finds the words and prefixes that are far more common in toxic ones. A text's evidence is the
sum of their log-likelihood ratios, and a logistic regression on evidence and length gives the score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.chunks import apply_chunked_udf
from tallymill.llm.deobfuscation import CharacterModel, fit_character_model
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.words import NON_WHITESPACE, find_words
from tallymill.workspace import scratch_table

# A term is a word prefix of one of these lengths, or the whole word with a trailing space.
STEM_LENGTHS = range(3, 13)
# A term's minimum count in toxic texts, and the minimum ratio of its toxic rate to its clean rate.
MIN_OCCURRENCES = 3
MIN_LIFT = 10
# Minimum log-likelihood ratio against the null hypothesis that the term is equally common in both classes.
MIN_SIGNIFICANCE = 6
# Examples are near-duplicates if their bottom-k sketches of word shingles share a hash.
SKETCH_SIZE = 4
SKETCH_WORDS = 10
# Typical feature values, used to put the features on a similar scale, and the regularisation strength.
EVIDENCE_SCALE = 4
LENGTH_SCALE = 200
L2_PENALTY = 0.1


class Lexicon(NamedTuple):
    """Terms, their weights (log lift in toxic texts), and the expected background evidence per word."""

    terms: pa.Array
    weights: np.ndarray
    background: float

    def signals(self, texts: pa.Array) -> np.ndarray:
        """Return the features of each deobfuscated text: an intercept, log-scaled evidence and log-scaled length.

        Each word contributes its highest term weight. Evidence is normalised by the background expected for the
        text's word count.
        """
        words, distinct_words = find_words(
            RaggedArray.of_bytes(texts), NON_WHITESPACE
        ).numbered()
        whole_words = pc.binary_join_element_wise(
            distinct_words.cast(pa.string()), "", " "
        )
        weights = np.append(self.weights, 0)
        max_weights = np.zeros(len(distinct_words))
        for terms in [
            whole_words,
            *(
                pc.utf8_slice_codeunits(whole_words, 0, length)
                for length in STEM_LENGTHS
            ),
        ]:
            max_weights = np.maximum(
                max_weights,
                weights[pc.index_in(terms, self.terms).fill_null(-1).to_numpy()],
            )
        evidence = np.bincount(words.owners(), max_weights[words.values], len(texts))
        baseline = EVIDENCE_SCALE + self.background * words.lengths
        scaled_features = [
            np.log1p(evidence / baseline),
            np.log1p(words.lengths / LENGTH_SCALE),
        ]
        return np.column_stack([np.ones(len(texts)), *scaled_features])


class ToxicityModel(NamedTuple):
    """A fitted toxicity model. Its size is bounded, and it is serialised with the tasks."""

    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored with zero evidence."""
        lexicon = self.lexicon
        coefficients = self.coefficients
        deobfuscated = self.characters.restore(text)
        return apply_chunked_udf(
            lambda texts: _sigmoid(lexicon.signals(texts) @ coefficients),
            deobfuscated,
            "double",
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 100_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit on at most ``max_examples`` of the ``docs`` that have ``binary_labels``, sampled by a seeded hash.

    Duplicate ids, duplicate texts and near-duplicates count once. The ``max_terms`` most significant terms are kept.
    Without toxic examples no score exceeds 0.5. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    character_model = fit_character_model(docs)
    matched_labels = labels.select("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deobfuscated = sample.withColumn("text", character_model.restore("text"))
    with scratch_table(_with_sketch(deobfuscated)) as sketched, scratch_table(
        _deduplicate_by_sketch(sketched)
    ) as examples:
        lexicon = _build_lexicon(examples, max_terms)
        features = apply_chunked_udf(
            lambda texts: list(lexicon.signals(texts)), "text", "array<double>"
        )
        training = examples.select(features.alias("signals"), "label").toArrow()
    design_matrix = pc.list_flatten(training["signals"]).to_numpy().reshape(-1, 3)
    return ToxicityModel(
        character_model,
        lexicon,
        _fit_logistic_regression(design_matrix, training["label"].to_numpy()),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` whose full text scores below ``threshold``, with all columns unchanged."""
    return docs.filter(model.score("text") < threshold)


def _with_sketch(docs: DataFrame) -> DataFrame:
    starts = sequence(lit(1), greatest(size("words") - SKETCH_WORDS + 1, lit(1)))
    shingle_hashes = transform(
        starts, lambda start: xxhash64(F.slice("words", start, SKETCH_WORDS))
    )
    sketch = F.slice(sort_array(array_distinct(shingle_hashes)), 1, SKETCH_SIZE)
    return (
        docs.withColumn("words", split("text", " "))
        .withColumn("sketch", sketch)
        .drop("words")
    )


def _deduplicate_by_sketch(sketched: DataFrame) -> DataFrame:
    """Keep the examples that have the lowest ``doc_id`` for every hash in their sketch.

    Otherwise a duplicated toxic text would make all its words look toxic.
    """
    hashes = sketched.select("doc_id", explode("sketch").alias("hash"))
    first_doc_per_hash = hashes.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    first_occurrence_counts = first_doc_per_hash.groupBy("doc_id").agg(
        count("*").alias("wins")
    )
    canonical_docs = sketched.join(first_occurrence_counts, "doc_id").filter(
        "wins >= size(sketch)"
    )
    return canonical_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _build_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Build a lexicon of the most significant toxic terms, counting each once per distinct matching word in a text.

    A prefix must meet the thresholds without its most frequent toxic word. Otherwise a single insult would flag
    every word with the same prefix.
    """
    occurrences = examples.select(
        "label", explode(array_distinct(split("text", " "))).alias("word")
    )
    label_counts = [
        count_if(col("label") == 1).alias("toxic"),
        count_if(col("label") == 0).alias("clean"),
    ]
    toxic, clean = col("toxic"), col("clean")
    with scratch_table(
        occurrences.filter("word != ''").groupBy("word").agg(*label_counts)
    ) as word_counts:
        total_toxic, total_clean = (
            total or 1 for total in word_counts.agg(F.sum(toxic), F.sum(clean)).first()
        )
        whole_word = concat("word", lit(" "))
        terms = array_distinct(
            array(
                whole_word,
                *[substring(whole_word, 1, length) for length in STEM_LENGTHS],
            )
        )
        by_term = word_counts.select(
            explode(terms).alias("term"), toxic, clean
        ).groupBy("term")
        excluded_count = when(col("term").endswith(" "), 0).otherwise(F.max(toxic))
        counts = by_term.agg(
            (F.sum(toxic) - excluded_count).alias("toxic"), F.sum(clean).alias("clean")
        )

        overall_rate = (toxic + clean) / (total_toxic + total_clean)
        significance = toxic * log(toxic / total_toxic / overall_rate)
        significance += when(
            clean > 0, clean * log(clean / total_clean / overall_rate)
        ).otherwise(0)
        clean_rate = (clean + 1) / total_clean
        lift = toxic / total_toxic / clean_rate
        candidates = counts.filter(
            (toxic >= MIN_OCCURRENCES)
            & (lift >= MIN_LIFT)
            & (significance >= MIN_SIGNIFICANCE)
        )
        top_terms = candidates.orderBy(significance.desc(), "term").limit(max_terms)
        table = top_terms.select(
            "term", log(lift).alias("weight"), clean_rate.alias("rate")
        ).toArrow()
    weights = table["weight"].to_numpy()
    return Lexicon(
        table["term"].combine_chunks(), weights, weights @ table["rate"].to_numpy()
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, n_iterations: int = 50
) -> np.ndarray:
    """Fit the coefficients by Newton's method. The L2 penalty keeps them finite when the classes are separable."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(n_iterations):
        scores = _sigmoid(features @ coefficients)
        hessian = (features.T * scores * (1 - scores)) @ features + L2_PENALTY * np.eye(
            len(coefficients)
        )
        coefficients -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + L2_PENALTY * coefficients
        )
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
