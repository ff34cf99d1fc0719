"""Generate small random tables with nulls, ties, duplicates, dangling foreign keys, cycles and hot keys.

All data is synthetic, including the deliberately corrupted text.
"""

from datetime import date, datetime, timedelta
from random import Random

HOT_PRODUCT_ID = 78
SPACES = [" ", "  ", "\t", "\xa0", " \N{EM SPACE}", "\x85"]
TITLES = [
    "",
    "null",
    " padded ",
    'Rivers: A "Field" Guide, 2nd ed.',
    "Caf\xe9 Atlas",
    "Cafe\N{COMBINING ACUTE ACCENT} Atlas",
    "back\\slash\\",
    '\\"',
    "tab\tand\x85next\N{LINE SEPARATOR}line",
    "100%_sure",
    "#1 \N{GRINNING FACE}",
    "reviews: downloaded: 3",
]
GROUPS = ["Book", "Book", "Book", "book", "Music", "Music ", "", None]
CUSTOMERS = [
    "GUEST",
    "GUEST",
    "guest",
    "",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    *(f"C{n}" for n in range(20)),
]
CATEGORY_NAMES = [
    "General",
    "General",
    "Books",
    "Doe [lute]",
    "Best of [2019]",
    "A > B ",
    " ",
    "",
    "title: x",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    product_ids = [-3, 0, HOT_PRODUCT_ID, 123, 2**40, *range(1, 56)]
    return {
        **_catalog(rng, product_ids),
        "dump_line": _to_line_rows(
            rng,
            [_dump_file(rng, rate) for rate in (0.15, 0.0, 0.3, 0.02)]
            + [["no records"]],
        ),
        "upload_line": _to_line_rows(
            rng,
            [_upload_file(rng, product_ids, num_rows) for num_rows in (60, 40, 0, 60)],
        ),
        "review_feed": _feed(rng, product_ids),
        "lookup_request": [
            (
                n,
                _maybe_null(rng, rng.randrange(90), 0.4),
                _maybe_null(rng, format_asin(rng.randrange(90)), 0.4),
                _title(rng),
            )
            for n in range(40)
        ]
        + [
            (40, None, format_asin(HOT_PRODUCT_ID), "No such title"),
            (41, None, "", None),
        ],
    }


def format_asin(product_id: int) -> str:
    return f"{product_id:010d}" if product_id else ""


def _maybe_null(rng: Random, value: object, null_rate: float = 0.1) -> object:
    return None if rng.random() < null_rate else value


def _title(rng: Random) -> str | None:
    return _maybe_null(rng, rng.choice(TITLES))


def _add_duplicates(pairs: set[tuple]) -> list[tuple]:
    return sorted(pairs) + sorted(pairs)[::9]


def _catalog(rng: Random, product_ids: list[int]) -> dict[str, list[tuple]]:
    def sample_product_id() -> int:
        return (
            HOT_PRODUCT_ID
            if rng.random() < 0.3
            else rng.choice([*product_ids[:-8], 900, 901])
        )

    def sample_votes() -> int | None:
        return _maybe_null(rng, rng.choice([0, 0, 1, 2, 3, 7]), 0.02)

    dates = [
        date(2023, 11, 30) + timedelta(days=n)
        for n in (-400, 0, 0, 1, 29, 30, 31, 32, 90)
    ]
    reviews = [
        (
            sample_product_id(),
            rng.choice(dates),
            rng.choice(CUSTOMERS),
            _maybe_null(rng, rng.randint(1, 5)),
            sample_votes(),
            sample_votes(),
        )
        for _ in range(700)
    ]
    shared_reviews = [review[1:] for review in reviews[:5]] + [
        (dates[1], f"C{n}", 5, 0, 0) for n in range(3)
    ]
    reviews += [
        (edition_id, *review)
        for edition_id in (*product_ids[-3:], 902)
        for review in shared_reviews
    ]
    reviews += [(product_ids[-4], *review) for review in shared_reviews[1:]] + [
        (product_ids[-5], dates[0], "C1", None, None, None)
    ]
    reviews += rng.sample(reviews, 40)
    parent_edges = {(n, rng.randrange(max(n - 4, 0), n)) for n in range(3, 27)}
    parent_edges |= {
        (9, 1),
        (30, 31),
        (31, 32),
        (32, 30),
        (29, 30),
        (28, 28),
        (5, 99),
        (99, 0),
    }
    return {
        "product": [
            (
                n,
                format_asin(n),
                _title(rng),
                rng.choice(GROUPS),
                _maybe_null(rng, rng.randint(-1, 25)),
                _maybe_null(rng, n % 9 > 0),
            )
            for n in product_ids
        ],
        "review": [(3 * n - 5, *review) for n, review in enumerate(reviews)],
        "category": [(n, rng.choice(CATEGORY_NAMES)) for n in range(34)],
        "category_parent": sorted(parent_edges),
        "product_category": _add_duplicates(
            {
                (sample_product_id(), rng.choice([0, 0, 99, *range(33)]))
                for _ in range(220)
            }
        ),
        "product_similar": _add_duplicates(
            {
                (sample_product_id(), format_asin(sample_product_id()))
                for _ in range(170)
            }
        ),
    }


def _dump_file(rng: Random, corruption_rate: float) -> list[str]:
    def maybe_corrupt(valid_value: object, *corrupt_values: object) -> object:
        return (
            rng.choice(corrupt_values)
            if rng.random() < corruption_rate / 2
            else valid_value
        )

    def maybe_corrupt_number(value: int) -> object:
        return maybe_corrupt(
            value,
            f"+{value}",
            f"0{value}\xa0",
            f"{value}.0",
            "",
            "two",
            "1,204",
            2**31,
            2**63,
            -1,
        )

    def generate_category_path() -> str:
        category_ids = sorted(rng.sample(range(25, 45), rng.randint(1, 4)))
        segments = (
            f"|{rng.choice(CATEGORY_NAMES if corruption_rate else CATEGORY_NAMES[:4])}[{maybe_corrupt(n, 30, 2**64, 'x')}]"
            for n in category_ids
        )
        return f"{maybe_corrupt('   ', 'before[7]', '')}{''.join(segments)}"

    def generate_review_line() -> str:
        review_date = f"2023-{rng.randint(11, 12)}-{rng.choice([1, 30])}"
        review_date = maybe_corrupt(
            review_date, "2023-2-30", "0000-1-1", "23-1-1", "0999-01-02"
        )
        customer_id = maybe_corrupt(rng.choice(CUSTOMERS[4:]), "x" * 255, "x" * 256)
        tokens = [
            review_date,
            "customer:",
            customer_id,
            "rating:",
            maybe_corrupt(rng.randint(1, 5), 0, 6, "+3"),
        ]
        tokens += [
            "votes:",
            maybe_corrupt_number(rng.randrange(4)),
            "helpful:",
            maybe_corrupt_number(rng.randrange(4)),
            "flagged:",
            "no",
        ]
        return "    " + rng.choice(SPACES).join(
            map(str, tokens[: maybe_corrupt(9, 0, 3, 8, 11)])
        )

    lines = ["# crawl", "reviews: downloaded: 2", " Id: 1"]
    for product_id in [
        HOT_PRODUCT_ID,
        *rng.sample([*range(1, 56), *range(200, 290)], 30),
    ]:
        asin = maybe_corrupt(
            format_asin(product_id), "", "A" * 20, "A" * 21, format_asin(product_id + 1)
        )
        similar_asins = [
            maybe_corrupt(
                format_asin(rng.randrange(260)), "SHORT", "\xe9" * 10, "a_b_c_d_e1,"
            )
            for _ in range(5)
        ]
        category_paths = [generate_category_path() for _ in range(rng.randrange(4))]
        reviews = [
            generate_review_line()
            for _ in range(60 if product_id == HOT_PRODUCT_ID else rng.randrange(5))
        ]
        downloaded = maybe_corrupt(len(reviews), 1, 99, 10**30, "", "-1")
        record = [
            f"ASIN: {asin}",
            f"  title: {rng.choice(TITLES)}",
            f"  group:{rng.choice(SPACES)}{rng.choice(GROUPS[:-1])}",
            f"  salesrank: {maybe_corrupt_number(rng.randint(-1, 25))}",
            f"  similar: 5  {'  '.join(similar_asins)}",
            f"  categories: {maybe_corrupt_number(maybe_corrupt(len(category_paths), 1, 9))}",
            *category_paths,
            f"  reviews: total: {maybe_corrupt_number(rng.randrange(7))}  downloaded: {downloaded}  avg rating: 4",
            *reviews,
            "",
        ]
        noise_lines = [
            "",
            " \t",
            "title",
            "group : x",
            "Title: x",
            "  Id: 5",
            "salesrank: 7",
            "categories: 2",
            generate_category_path(),
        ]
        noise_lines += [
            "\tdiscontinued product ",
            "discontinued product: no",
            f"similar: {asin}",
            "title: again",
        ]
        lines.append(f"Id:   {maybe_corrupt_number(product_id)}")
        for line in record:
            lines += maybe_corrupt(
                [line],
                [],
                [line, line],
                [rng.choice(noise_lines), line],
                [rng.choice(noise_lines), line],
            )
    return lines


def _upload_file(rng: Random, product_ids: list[int], num_rows: int) -> list[str]:
    def quote_field(text: str | None) -> str:
        return '"' + (text or "").replace('"', '""') + '"'

    num_columns = 5 if num_rows == 40 else 6
    lines = [
        ",".join(
            ["product_id", "asin", "title", "product_group", "sales_rank", "active"][
                :num_columns
            ]
        )
    ]
    for _ in range(num_rows):
        product_id = rng.choice([*product_ids[:14], *range(300, 312)])
        asin = format_asin(
            product_id if rng.random() < 0.7 else rng.choice([1, 2, 310, 311])
        )
        fields = [
            str(product_id),
            asin,
            quote_field(_title(rng)),
            "Book",
            str(rng.randint(-1, 3)),
            "true",
        ][:num_columns]
        if product_id % 2:
            fields[2:5] = [quote_field(TITLES[4]), "Music ", rng.choice(["1", "1", ""])]
        if rng.random() < 0.4:
            corrupt_values = [
                "",
                '""',
                'a"b',
                '"a"b',
                '"open',
                " 7\xa0",
                '"+7"',
                "7.0",
                "FALSE",
                "t",
                " true",
                "a,b",
            ]
            fields[rng.randrange(num_columns)] = rng.choice(
                [*corrupt_values, "x" * 21, str(2**31), str(2**63)]
            )
        line = ",".join(fields)
        lines += rng.choice(
            [[line]] * 8 + [[line, line], ["", line], [" "], [line.rpartition(",")[0]]]
        )
    return lines


def _to_line_rows(rng: Random, files: list[list[str]]) -> list[tuple]:
    rows = [
        (3 * index - 2, line_no, line + ("\r" if index == 1 else ""))
        for index, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    rng.shuffle(rows)
    return rows


def _feed(rng: Random, product_ids: list[int]) -> list[tuple]:
    events = []
    for event_id in range(300):
        posted_at = datetime(2025, 1, rng.choice([1, 7, 16]), 22) + timedelta(
            minutes=15 * rng.randrange(16)
        )
        posted_at += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        delay = rng.choice(
            [
                timedelta(seconds=-5),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
            ]
        )
        product_id = rng.choice(
            [
                HOT_PRODUCT_ID,
                rng.choice(product_ids),
                rng.choice([*product_ids, 900, 901]),
            ]
        )
        customer_id = rng.choice([*CUSTOMERS, *["C1"] * 10, "x" * 255, "x" * 256])
        values = [
            posted_at,
            product_id,
            customer_id,
            rng.choice([0, 6, *range(1, 6), *range(1, 6)]),
            2,
            rng.randrange(4),
        ]
        events.append(
            (
                event_id,
                posted_at + delay,
                *(_maybe_null(rng, value, 0.05) for value in values),
            )
        )
    events += rng.choices(events, k=60)
    rng.shuffle(events)
    return events
