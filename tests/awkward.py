"""Generators for small test tables of mostly edge cases. All data, including the corrupted text, is synthetic."""

import random
from math import inf, nan

from tallymill.plans.feed import (
    CPU_SECONDS,
    MEMORY_AVAILABLE,
    MEMORY_TOTAL,
    WORKING_SET,
)
from tests.support import MOVIE_HEADER, seconds_after_noon

NULL_PLACEHOLDERS = [None, "", " ", "NA", "null", "NaN", " NaN"]
INVALID_NUMBERS = [
    *NULL_PLACEHOLDERS,
    "abc",
    "7,5",
    "1e3",
    ".5",
    "5.",
    "7\n",
    "\t7",
    "７",
    "Infinity",
]
INTEGERS = [
    "0",
    "-0.9",
    "+7",
    " 12 ",
    "007",
    "2001.0",
    "2001.50",
    "5000",
    "2147483648",
    "-2147483648",
    "9" * 20,
]
LISTS = [
    None,
    "",
    " ",
    "NA",
    "/",
    "a",
    "a/a",
    "a//b/ c /",
    "\u3000a/b\xa0",
    "A/a b",
    "\ta",
    "😀/～",
    "None/a",
]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "x",
    'say "hi"',
    "a,b",
    "two\nlines",
    "c\r\nd",
    "end\\",
    '"',
    " #pad ",
    "Ab ab\u3000AB é",
]
WORDS = ["a", "A", "É", "é", "e\u0301", "Жук", "山", "a,", "x\u200by", "😀", "～"]
SEPARATORS = [
    " ",
    "  ",
    "\t",
    "\x1c",
    "\x1f",
    "\x85",
    "\xa0",
    "\u2003",
    "\u2028",
    "\u3000",
]
NULL_OR_NON_FINITE = [None, nan, inf, -inf]
MIB = 1024 * 1024


def generate_tables(seed=7):
    """Return the generated rows for each table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "movies_raw": generate_movies(rng, 900),
        "movie_files": movie_files(rng),
        "text_lines": text_lines(rng),
        "metric_samples": metric_samples(rng),
        "visits": generate_visits(rng),
        "visit_counters": [("home", 2**31 - 2), ("home ", 0), ("never", 9)],
        "digit_images": digit_images(rng),
        "training_runs": training_runs(rng),
        "batch_losses": batch_losses(rng),
        "digit_scores": digit_scores(rng),
    }


def generate_movies(rng, count):
    def make_number(*typical_values):
        return rng.choice(
            typical_values if rng.random() < 0.6 else INVALID_NUMBERS + INTEGERS
        )

    def make_movie():
        return (
            make_number(*map(str, range(60))),
            rng.choice(TEXTS),
            rng.choice(TEXTS),
            rng.choice(LISTS),
            rng.choice(
                ["9.5", " 9.5 ", "7.25", "0.1", "-1", "10"]
                if rng.random() < 0.7
                else INVALID_NUMBERS
            ),
            make_number("1999", "2000", "2001", "2003", "2021", "2022"),
            make_number("4999", "5000", "80000", "-3"),
            make_number("1", "2"),
            rng.choice(LISTS),
            rng.choice(LISTS),
            rng.choice(TEXTS),
        )

    return _add_duplicates(rng, [make_movie() for _ in range(count)] + [(None,) * 11])


def generate_csv_text(rng, header, records):
    """Return CSV text with redundant quoting, mixed line endings, blank lines and sometimes a byte order mark."""

    def format_field(value, is_only_field):
        text = value or ""
        needs_quotes = any(character in text for character in ',"\r\n') or (
            is_only_field and not text
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else text
        )

    text = rng.choice(["", "\ufeff"]) + header
    for record in records:
        text += rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        text += ",".join(format_field(value, len(record) == 1) for value in record)
    return text + rng.choice(["", "\n", "\r\n"])


def movie_files(rng):
    def make_csv(count):
        records = [
            (*movie, "surplus")[: rng.choice([11] * 12 + [1, 6, 10, 12])]
            for movie in generate_movies(rng, count)
        ]
        return generate_csv_text(rng, MOVIE_HEADER, records)

    contents = [
        "",
        "",
        "\ufeff",
        MOVIE_HEADER,
        MOVIE_HEADER + "\r\n",
        *[make_csv(size) for size in (1, 5, 40, 90, 500)],
    ]
    contents += [contents[-2], contents[-3], f"{MOVIE_HEADER}\n777,new,,a,5,2000,,,,,"]
    rng.shuffle(contents)
    return [
        (
            3 * i - 4,
            "same-name.csv",
            seconds_after_noon(rng.choice([0, 1e-6, 60])),
            text,
        )
        for i, text in enumerate(contents)
    ]


def text_lines(rng):
    def make_line():
        return "".join(
            rng.choice(SEPARATORS) + rng.choice(WORDS) for _ in range(rng.randrange(6))
        )

    lines = [(line_id, f"f{line_id // 40}", make_line()) for line_id in range(200)]
    return [(-1, "marked", "\ufeffa"), *lines, (200, "blank", " "), (201, "", "")]


def metric_samples(rng):
    """Generate two hours of sparse samples, many on or one microsecond away from window and block boundaries."""

    def make_sample(metric, value_fn, **labels):
        grid_seconds = rng.choice([0, 600, 3300, 3600, 6900]) + 30 * rng.randrange(12)
        seconds = grid_seconds + rng.choice([0, 0, 0, 1e-6, -1e-6, 11])
        label_names = ("cpu", "mode", "namespace", "pod", "container")
        default_labels = {
            name: rng.choice([None, ""] * 20 + ["stray"]) for name in label_names
        }
        return {
            "metric": metric,
            "instance": rng.choice(["n1", "n1", "n2", "N1"]),
            **default_labels,
            **labels,
            "ts": seconds_after_noon(seconds),
            "value": (
                value_fn(seconds)
                if rng.random() < 0.9
                else rng.choice(NULL_OR_NON_FINITE)
            ),
            "received_at": seconds_after_noon(
                seconds + rng.choice([1, 1, 1, 200, 600, 600.000001, 2000, -3000])
            ),
        }

    def make_counter_value(seconds):
        return rng.choice([seconds / 8] * 12 + [seconds / 8 + 16, 1])

    def make_gauge_value(_):
        return rng.choice([0, 100, 300, 600, 1000]) * MIB

    rows = []
    for _ in range(700):
        pod_labels = {
            "pod": rng.choice([None, "", "p", "p", "b/p", *"cdefghijklmnoq"]),
            "namespace": rng.choice([None, "", "a", "a/b"]),
        }
        modes = ["idle", "idle", "idle", "user", None]
        rows += [
            make_sample(
                CPU_SECONDS,
                make_counter_value,
                cpu=rng.choice(["0", "", None]),
                mode=rng.choice(modes),
            ),
            make_sample(rng.choice([MEMORY_AVAILABLE, MEMORY_TOTAL]), make_gauge_value),
            make_sample(
                WORKING_SET,
                make_gauge_value,
                container=rng.choice([None, "", "app", "app", "side"]),
                **pod_labels,
            ),
        ]
    unrelated_sample = {
        "metric": "other",
        "instance": "silent",
        "ts": seconds_after_noon(7243),
        "value": nan,
        "received_at": seconds_after_noon(7244),
    }
    return _add_duplicates(rng, [*rows, unrelated_sample])


def generate_visits(rng):
    def make_visit(visit_id):
        seconds = rng.choice([0, 0, 1, 3599.999999, 3600, 7200, 90000])
        counter_key = rng.choice(
            ["home"] * 6 + ["Home", "home ", "", None, f"once-{visit_id}"]
        )
        return (
            visit_id,
            counter_key,
            seconds_after_noon(seconds),
            seconds_after_noon(seconds + rng.choice([0, 0, 7200])),
        )

    return _add_duplicates(
        rng, [make_visit(visit_id) for visit_id in rng.sample(range(-500, 500), 400)]
    )


def digit_images(rng):
    def make_pixels():
        pixels = rng.choices(range(256), k=784)
        return rng.choice(
            [pixels] * 8 + [None, [], pixels[:-1], [*pixels, 0], [*pixels[:-1], None]]
        )

    labels = [*range(10), None, -1, 10]
    splits = ["train", "train", "test", "other"]
    return [
        (image_id, rng.choice(splits), make_pixels(), rng.choice(labels))
        for image_id in rng.sample(range(-20, 100), 90)
    ]


def training_runs(rng):
    return [
        (
            run_id,
            rng.choice(["single", "ddp"]),
            rng.choice([0, 1, 1, 2, 4]),
            2,
            rng.choice([8, 16, 32]),
            0.1,
        )
        for run_id in range(16)
    ]


def batch_losses(rng):
    keys = {
        (rng.randrange(2, 18), rng.randint(1, 3), rng.randrange(3), rng.randrange(3))
        for _ in range(250)
    }
    losses = [0.5, 2.25, None] * 5 + NULL_OR_NON_FINITE
    durations = [0.25, 1.5, 0.0, -1.0] * 2 + NULL_OR_NON_FINITE
    rows = [
        (
            *key,
            rng.choice([0, 3, 8, 2**31 - 1]),
            rng.choice(losses),
            rng.choice(durations),
        )
        for key in sorted(keys)
    ]
    return _add_duplicates(rng, rows)


def digit_scores(rng):
    def make_scores():
        scores = rng.choices(
            rng.choice(
                [[0.0, 1.0], [-0.0, 0.0], [0.1, -2.7, 3.3], [-9000.5, 4000.25, 8000.0]]
            ),
            k=10,
        )
        return rng.choice(
            [scores] * 8
            + [
                None,
                scores[:9],
                [*scores, 1.0],
                [*scores[:9], rng.choice(NULL_OR_NON_FINITE)],
            ]
        )

    keys = {(rng.randrange(3, 18), rng.randrange(-20, 100)) for _ in range(500)}
    return _add_duplicates(rng, [(*key, make_scores()) for key in sorted(keys)])


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows
