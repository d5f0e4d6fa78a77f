"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random

import duckdb
from pyspark.sql.functions import lit

from tallymill.sources.tables import create_local_df

SYLLABLES = "ka lo mi ren tha vo su ne dor pel an is ger wu é bra ti om".split()
INSULTS = ["idiot", "stupid", "loser"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "a b",
    "é",
    "\x00",
    "😀 🎉",
    "漢字かな交じり文",
    "a\u00a0b\u3000c\u2003d\x1ce",
]


def generate_words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng, count):
    """Generate roughly ``count`` words, split into sentences and lines."""
    sentences = [
        " ".join(generate_words(rng, rng.randint(5, 15))).capitalize() + "."
        for _ in range(max(count // 10, 1))
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def junk(rng, count):
    """Generate low-quality text whose words are uppercase, symbol-heavy, pipe-delimited or repeated."""
    format_word = rng.choice(
        [
            lambda word: f"{word.upper()}!!",
            "{}###".format,
            "{} |".format,
            lambda word: f"{word} " * 9,
        ]
    )
    return " ".join(map(format_word, generate_words(rng, count)))


def insulting(rng, count, insults=INSULTS):
    """Generate prose containing three insults."""
    return " ".join(f"{prose(rng, count // 3)} {rng.choice(insults)}" for _ in range(3))


def make_long_text():
    """Return a text that exceeds the chunk size."""
    return prose(random.Random(1), 350_000)


def make_documents(spark, texts, ids=None, partitions=3):
    ids = range(len(texts)) if ids is None else ids
    return create_local_df(
        spark, list(zip(ids, texts)), "doc_id bigint, text string"
    ).repartition(partitions)


def add_conflicting_columns(df, *column_names):
    """Add literal columns with the given names to ``df``, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*column_names, "odd.name")})


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def make_labels(spark, labels):
    return create_local_df(spark, list(labels.items()), "doc_id bigint, label int")


def run_documents_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted(connection.sql(sql).fetchall())
