"""Tests that every CSV reader returns the fields as written. All file contents are synthetic."""

import csv
import gzip
import io
import itertools
import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallymill.session import overridden
from tallymill.sources import csv_files, csv_records, csv_splitting
from tallymill.sources.tables import create_local_df
from tests.awkward import generate_csv_text
from tests.support import assert_same_rows, collect_sorted_rows, write_files

COLUMNS = ("a", "b", "c")
FIELD_FRAGMENTS = [
    "x",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    "\t",
    "é",
    "😀",
    "\ufeff",
    "\x00",
    "NA",
]


def random_field(rng):
    return (
        "".join(rng.choices(FIELD_FRAGMENTS, k=rng.choice([0, 0, 1, 1, 2, 5]))) or None
    )


def with_named_fields(records_df):
    return records_df.select(
        "*",
        *csv_records.get_fields_by_name(COLUMNS),
        csv_records.is_well_formed().alias("well_formed"),
    )


def read_folder(spark, path):
    return with_named_fields(csv_files.open_csv(spark, path).records)


def parse_content_column(files_df):
    return with_named_fields(csv_records.with_fields(csv_records.split_files(files_df)))


@pytest.fixture(scope="module")
def dirty_files():
    """Return file contents keyed by ID, and the expected ``(id, a, b, c, well_formed)`` rows."""
    rng = random.Random(3)
    contents = {0: "", 1: "\ufeff"}
    rows = []
    for file_id in range(2, 200):
        records = [
            [random_field(rng) for _ in range(rng.choice([1, 2, 3, 3, 3, 4]))]
            for _ in range(rng.randrange(9))
        ]
        contents[file_id] = generate_csv_text(
            rng, rng.choice(["a,b,c", '"a","b","c"']), records
        )
        rows += [
            (file_id, *[*record, None, None][:3], len(record) == 3)
            for record in records
        ]
    return contents, rows


@pytest.fixture
def dirty_folder(tmp_path, dirty_files):
    return write_files(
        tmp_path,
        {f"part-{file_id}.csv": text for file_id, text in dirty_files[0].items()},
    )


def test_reads_all_files_in_directory(spark, dirty_folder, dirty_files):
    records_df = read_folder(spark, dirty_folder)
    file_id = csv_files.extract_file_id(col("source_file"))
    assert_same_rows(
        collect_sorted_rows(records_df, file_id, *COLUMNS, "well_formed"),
        dirty_files[1],
    )


@pytest.fixture
def tiny_splits(spark, monkeypatch):
    """Treat files of a few hundred bytes as large, with chunks small enough that many records span several."""
    monkeypatch.setattr(csv_splitting, "CHUNK_LINES", 3)
    monkeypatch.setattr(csv_files, "COMPRESSION_RATIO", 0)
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "97",
        "spark.sql.files.maxPartitionNum": "7",
    }
    with overridden(spark, {csv_files.SMALL_FILE_SETTING: "200", **split_settings}):
        yield


@pytest.mark.parametrize("seed", range(3))
def test_large_file_is_split_across_tasks(
    spark, tmp_path, tiny_splits, many_partitions, seed
):
    rng = random.Random(seed)
    records = [
        [random_field(rng) for _ in range(rng.choice([1, 2, 3, 3, 3, 4]))]
        for _ in range(1500)
    ]
    records.insert(700, ["spans", "a,b,c\n\n1,2,3\r\n" * 60, "splits"])
    contents = {
        "large.csv": generate_csv_text(rng, "a,b,c", records),
        "small.csv": "a,b,c\nx,y,z",
        "empty.csv": "",
    }
    df = read_folder(spark, write_files(tmp_path, contents))
    expected = [
        (*[*record, None, None][:3], len(record) == 3) for record in [*records, "xyz"]
    ]
    assert_same_rows(collect_sorted_rows(df, *COLUMNS, "well_formed"), expected)
    assert (
        max(size for _, size in df.groupBy(spark_partition_id()).count().collect())
        < len(records) / 3
    )


def test_field_parsing_matches_python_csv_for_all_short_records(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('é,"', repeat=length)
    ]
    lines += [f"{line}\r" for line in lines]
    expected = {
        line: [field or None for field in next(csv.reader([line]))] for line in lines
    }
    records_df = csv_records.with_fields(
        create_local_df(spark, [(line,) for line in expected], "record string")
    )
    assert dict(records_df.collect()) == expected


def test_unescaped_quotes_parse_identically_in_split_and_unsplit_files(
    spark, tmp_path, tiny_splits
):
    lines = [
        '1,a 5" disk,x',
        '2,ends in",y',
        '3,"two\nlines",z',
        '4,"",""""',
        '5,x"y"z,"a\n""\nb"',
    ]
    content = "\n".join(["", "a,b,c", *random.Random(1).choices(lines, k=300)])
    (tmp_path / "whole.csv.gz").write_bytes(gzip.compress(content.encode()))
    unsplit_df = read_folder(spark, str(tmp_path / "whole.csv.gz"))
    split_df = read_folder(
        spark, write_files(tmp_path / "plain", {"split.csv": content})
    )
    assert unsplit_df.count() == 300
    assert collect_sorted_rows(
        split_df, *COLUMNS, "well_formed"
    ) == collect_sorted_rows(unsplit_df, *COLUMNS, "well_formed")


@pytest.mark.parametrize("reader", ["small", "large", "stream", "column"])
def test_every_reader_matches_python_csv(spark, tmp_path, request, reader):
    rng, contents, expected = random.Random(8), {}, []
    for file_id in range(12):
        records = [
            [random_field(rng) for _ in range(rng.choice([2, 3, 3, 4]))]
            for _ in range(25)
        ]
        header = rng.choice(["", "\n", "\r\n", "\r\n\n\r\n\n"]) + ",".join(
            rng.sample([*COLUMNS, '"d\n\n\n\n"'], 3)
        )
        body = generate_csv_text(
            rng, header, [*records, ["1", "2", "end\r"], ["1", "2", "\r"]]
        )
        contents[f"{file_id}.csv"] = text = body + rng.choice(
            ["", '\n"x"y"z",5" disk,""', '\n1,"never\nclosed']
        )
        column_names, *rows = filter(
            None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        )
        for fields in rows:
            expected.append(
                (
                    *[
                        dict(zip(column_names, fields)).get(name) or None
                        for name in COLUMNS
                    ],
                    len(fields) == 3,
                )
            )

    input_dir = write_files(tmp_path / "in", contents)
    actual = []
    if reader == "large":
        request.getfixturevalue("tiny_splits")

    def collect_records(records_df):
        actual.extend(collect_sorted_rows(records_df, *COLUMNS, "well_formed"))

    if reader == "stream":
        writer = csv_files.stream_file_paths(
            spark.readStream, input_dir
        ).writeStream.trigger(availableNow=True)
        writer = writer.foreachBatch(
            lambda files_df, _: collect_records(
                with_named_fields(csv_files.open_csv_batch(files_df).records)
            )
        )
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    elif reader == "column":
        collect_records(
            parse_content_column(
                create_local_df(
                    spark, list(contents.items()), "name string, content string"
                )
            )
        )
    else:
        collect_records(read_folder(spark, input_dir))
    assert_same_rows(actual, expected)


def test_csv_column_names_do_not_collide_with_helper_columns(spark, tmp_path):
    contents = {"a.csv": "modified_at,header\n1,2", "b.csv": "fields,modified_at\n3,4"}
    df = csv_files.open_csv(spark, write_files(tmp_path, contents)).table()
    assert df.columns == ["modified_at", "header", "fields"]
    assert collect_sorted_rows(df) == [("1", "2", None), ("4", None, "3")]


def test_parses_header_and_raises_when_missing(spark, tmp_path):
    contents = {"a.csv": "", "b.csv": '\ufeffid,"x,y",z.z\r\n1,2,3'}
    df = csv_files.open_csv(spark, write_files(tmp_path, contents)).table()
    assert (df.columns, collect_sorted_rows(df)) == (
        ["id", "x,y", "z.z"],
        [("1", "2", "3")],
    )
    with pytest.raises(ValueError, match="has a header"):
        csv_files.open_csv(spark, str(tmp_path / "a.csv")).table()


def test_column_pruning_preserves_all_records(spark, dirty_folder, dirty_files):
    records_df = read_folder(spark, dirty_folder)
    assert_same_rows(
        collect_sorted_rows(records_df, "b"), [(row[2],) for row in dirty_files[1]]
    )
    assert records_df.count() == len(dirty_files[1])
    assert records_df.filter("well_formed").count() == sum(
        row[-1] for row in dirty_files[1]
    )


def test_parses_file_contents_from_column(spark, dirty_files):
    files_df = create_local_df(
        spark, list(dirty_files[0].items()), "file_id bigint, content string"
    )
    records_df = parse_content_column(files_df)
    assert_same_rows(
        collect_sorted_rows(records_df, "file_id", *COLUMNS, "well_formed"),
        dirty_files[1],
    )


def test_large_field_is_not_truncated(spark, tmp_path):
    field = 'line with "quotes",\n' * 100_000
    content = 'a,b,c\n1,"' + field.replace('"', '""') + '",3\n'
    from_disk_df = read_folder(spark, write_files(tmp_path, {"big.csv": content}))
    files_df = create_local_df(spark, [(content,)], "content string")
    for records_df in (from_disk_df, parse_content_column(files_df)):
        assert collect_sorted_rows(records_df, *COLUMNS) == [("1", field, "3")]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(5)
    rows = [tuple(random_field(rng) for _ in COLUMNS) for _ in range(2000)]
    df = create_local_df(spark, rows, "a string, b string, c string").repartition(3)
    csv_files.write_csv(df, str(tmp_path))
    assert_same_rows(collect_sorted_rows(csv_files.write_csv(df, str(tmp_path))), rows)

    python_csv_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == list(COLUMNS)
        python_csv_rows += [
            tuple(field or None for field in record) for record in records
        ]
    assert_same_rows(python_csv_rows, rows)


def test_write_csv_preserves_types(spark, tmp_path):
    rows = [(2**63 - 1, 1e20, ""), (-1, 0.1, " "), (None, None, None)]
    written_df = csv_files.write_csv(
        create_local_df(spark, rows, "n bigint, x double, s string"), str(tmp_path)
    )
    assert collect_sorted_rows(written_df) == [
        (-1, 0.1, " "),
        (2**63 - 1, 1e20, None),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    ("path", "number"),
    [
        ("/d/catalog-000042.csv", 42),
        ("/d/7.csv.bz2", 7),
        ("/d/x_-3.csv", -3),
        ("/2026-03/movies.csv", None),
    ],
)
def test_extracts_file_id_from_path(spark, path, number):
    assert (
        spark.range(1).select(csv_files.extract_file_id(lit(path))).first()[0] == number
    )
