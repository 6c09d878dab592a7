"""A small dataset that is hard on purpose. Every value in it is made up for the tests.

Few distinct keys make ties, copies and near misses common. Times cluster around midnights, month
ends and the exact limits of the rules, and every column holds nulls and corrupted text.
"""

import random
from datetime import date, datetime, timedelta

from swipelake import domain
from tests.builders import (
    HEADER,
    make_csv_line,
    make_declined_txn,
    add_seconds,
    make_landing_lines,
    make_txn,
)

JOB_IDS = [
    "007260",
    "7260",
    "412e07",
    "a b:c%",
    "Ünï",
    "abc123",
    "ABC123",
    "ffffff",
    "unlisted",
]
# The last two sort differently by code point than by UTF-16 code unit.
NAMES = [
    "ann",
    "Ann",
    "ann ",
    "",
    "bo,b",
    'q"t',
    "back\\",
    "two\nlines",
    "é",
    "é",
    "￮",
    "😀",
]
CARDS = ["0012345678", "12345678", "1234-5678 90", "1234", "", "a1"]
AMOUNTS = [
    "100.00",
    "100",
    "1e2",
    "50000.49",
    "50000.50",
    "99999.995",
    "0",
    "0.005",
    "-100.00",
]
BAD_AMOUNTS = [
    " 7.5 ",
    "\t7",
    "1,473.55",
    "₹5",
    "NaN",
    "",
    "१२",
    "9999999999.995",
    "-.5",
    "+5.",
]
DAYS = [
    "2025-01-31",
    "2025-02-01",
    "2025-03-01",
    "2025-09-30",
    "2025-12-31",
    "2026-01-01",
]
BAD_TIMES = [
    "2025-02-30 00:00:00",
    "2025-01-01",
    "2025-01-01T10:00:00",
    "2025-01-01 24:00:00",
    " 2025-01-01 10:00:00",
    "0000-01-01 00:00:00",
    "1970-01-01 00:00:00",
    "",
]
JOB_STATUSES = ["CREATED", "EXTRACTED", "RUNNING", "TRANSFORMED", "FAILED", "extracted"]


def generate_tables(seed: int) -> dict[str, list]:
    """Generate rows for each table, deterministically for a given seed."""
    rng = random.Random(seed)
    lookup_lines = [
        "ann",
        " ann\t",
        "Ann\r",
        "",
        "  ",
        "😀",
        "m1",
        "12345678",
        "Examplecard",
    ]
    return {
        "card_txns": _generate_transactions(rng),
        "landing_lines": _generate_landing_lines(rng),
        "job_ledger": _generate_ledger(rng),
        "job_events": _generate_events(rng),
        "fraud_reviews": _generate_reviews(rng),
        **{
            f"{name}_lines": list(enumerate(rng.choices(lookup_lines, k=14)))
            for name in ("person", "card", "company", "merchant")
        },
    }


def _random_value(rng: random.Random, common_values, edge_cases=()):
    return rng.choice([None, *edge_cases] if rng.random() < 0.1 else common_values)


def _random_timestamp(rng: random.Random) -> datetime:
    offset = rng.choice([0, 1, 300, 301, 900, 1800, 1801, 3600, 3601]) * rng.choice(
        [-1, 1, 2]
    )
    return datetime.fromisoformat(rng.choice(DAYS)) + timedelta(seconds=offset)


def _generate_transactions(rng: random.Random) -> list[dict]:
    rows = [
        make_txn(
            job_id=rng.choice(JOB_IDS),
            person_name=_random_value(rng, NAMES[:3], NAMES),
            acct_num=_random_value(rng, ["a1", "a2", ""]),
            card_company=_random_value(rng, ["Examplecard", "examplecard"], NAMES),
            card_number=_random_value(rng, CARDS[:3], CARDS),
            txn_datetime=_random_value(rng, [str(_random_timestamp(rng))], BAD_TIMES),
            merch_name=_random_value(rng, ["m1", "M1 #2", "m2"], [*NAMES, "x" * 2500]),
            merch_cat=_random_value(rng, domain.CATEGORIES, ["travel", "Dining "]),
            txn_amount=_random_value(rng, AMOUNTS, BAD_AMOUNTS),
            pay_meth=_random_value(rng, ["UPI", "NEFT"], ["upi"]),
            city=_random_value(rng, ["X", "Y"], NAMES),
            txn_type=_random_value(
                rng, ["Purchase"] * 3 + list(domain.TRANSACTION_TYPES)
            ),
            bill_cyc=_random_value(
                rng, ["January"] * 30 + list(domain.BILLING_CYCLES), ["may", "unknown"]
            ),
            txn_status=_random_value(
                rng, ["Approved", "Declined", *domain.TRANSACTION_STATUSES], ["Zed"]
            ),
        )
        for _ in range(2500)
    ]
    for row in rng.sample(rows, 300):
        status = rng.choice([row["txn_status"], "Approved", "Pending", None])
        rows.append({**row, "job_id": rng.choice(JOB_IDS), "txn_status": status})
    for card_index in range(12):
        timestamp = "2025-01-05 23:40:00"
        for _ in range(30):
            timestamp = add_seconds(
                timestamp, rng.choice([0, 1, 300, 900, 900, 1800, 1801])
            )
            status = rng.choice(["Approved", "Pending", *["Declined"] * 5])
            rows.append(
                make_txn(
                    card_number=f"tested{card_index}",
                    txn_datetime=timestamp,
                    txn_status=status,
                )
            )
        for _ in range(10):
            days = rng.choice([0, 26, 27, 30, 30, 30, 33, 34])
            timestamp = add_seconds(timestamp, 86400 * days + rng.choice([0, 1]))
            status = rng.choice(["Reversed", *["Approved"] * 5])
            rows.append(
                make_txn(
                    card_number=f"monthly{card_index}",
                    txn_datetime=timestamp,
                    txn_status=status,
                )
            )
    rows += [
        make_declined_txn(
            "1969-07-20 20:17:40", card_company="Void", city="Void", txn_amount=None
        )
    ] * 4
    rows += [
        make_txn(
            person_name=f"chain{(7 * link + endpoint * 7) % 23}",
            card_number=f"k{link}",
            acct_num=None,
        )
        for link in range(8)
        for endpoint in (0, 1)
    ]
    rng.shuffle(rows)
    return rows


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    expected_columns = list(domain.TRANSACTION_COLUMNS)
    layouts = [
        expected_columns,
        expected_columns,
        sorted(expected_columns),
        [*expected_columns, "channel"],
        [*expected_columns, "Channel", "job_id", "a.b"],
        [name for name in expected_columns if name != "currency"],
        [*expected_columns, "city"],
        ["holder", *expected_columns[1:]],
        expected_columns[:4],
    ]
    merchants = [
        "m1",
        '"m, Ltd"',
        r'"say \"hi\", ok"',
        '""',
        " m ",
        'in"side',
        "Café 😀",
    ]

    def generate_line(columns: list[str]) -> str:
        line = make_csv_line(
            columns,
            **dict.fromkeys(
                set(columns) - set(expected_columns), rng.choice(["web", None])
            ),
            merch_name=_random_value(rng, merchants),
            merch_cat="Travel",
            txn_amount=_random_value(rng, AMOUNTS, ['"1,473.55"', " 7.5 "]),
            txn_datetime=_random_value(rng, ["2026-01-02 03:04:05"], BAD_TIMES),
            txn_status=_random_value(rng, ["Approved", "Declined"]),
        )
        return rng.choice(
            [line] * 12 + [line[:9], f"{line},", f"{line},more", "", "   ", HEADER]
        )

    files = {}
    for file_index in range(27):
        columns = layouts[file_index % len(layouts)]
        lines = [
            ",".join(columns),
            *(generate_line(columns) for _ in range(rng.choice([0, 25, 25, 25]))),
        ]
        files[f"/raw/job_id={rng.choice(JOB_IDS[:5])}/part-{file_index}.csv"] = lines
    body = [generate_line(expected_columns) for _ in range(5)]
    files["/raw/job_id=007260/headless.csv"] = body
    files["/raw/job_id=007260/blank-first.csv"] = ["", HEADER, *body]
    for name in (
        "_copy.csv",
        ".hidden.csv",
        "part.csv.crc",
        "_temporary/0/part.csv",
        "part.CSV",
    ):
        files[f"/raw/job_id=007260/{name}"] = [HEADER, *body]
    files["/raw/stray.csv"] = [HEADER, *body]
    return [
        *make_landing_lines(files),
        ("/raw/job_id=7260/no-first-line.csv", 2, make_csv_line()),
    ]


def _generate_job(rng: random.Random, job_id: str, status: str | None) -> dict:
    return {
        "job_id": job_id,
        "job_name": _random_value(rng, ["feed", "backfill"]),
        "status": status,
        "raw_path": _random_value(rng, [f"/raw/{job_id}"]),
        "processed_path": rng.choice([None, f"/out/{rng.randrange(99)}"]),
        "error_message": rng.choice([None, "disk", "Disk", "two\nlines"]),
    }


def _generate_ledger(rng: random.Random) -> list[dict]:
    statuses = [
        "EXTRACTED",
        "TRANSFORMED",
        "RUNNING",
        "EXTRACTED",
        "EXTRACTED",
        "FAILED",
        None,
    ]
    jobs = [
        _generate_job(rng, job_id, status)
        for job_id, status in zip(JOB_IDS, [*statuses, "TRANSFORMED"])
    ]
    jobs += [
        _generate_job(rng, f"old{i}", _random_value(rng, JOB_STATUSES))
        for i in range(60)
    ]
    creation_times = [
        datetime(2025, 6, 30, 23, 59, 59),
        datetime(2025, 7, 1),
        datetime(2025, 2, 1),
        None,
    ]
    latest_update = datetime(2025, 12, 31)
    update_times = [
        latest_update - timedelta(seconds=seconds)
        for seconds in (0, 900, 900.000001, 9999)
    ]
    return [
        {
            **job,
            "created_at": rng.choice(creation_times),
            "updated_at": _random_value(rng, update_times),
        }
        for job in jobs
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    job_ids = [*JOB_IDS, "old1", "old2", *(f"new{i}" for i in range(60))]
    jobs = [
        _generate_job(
            rng, rng.choice(job_ids + ["new0"] * 30), rng.choice(JOB_STATUSES)
        )
        for _ in range(400)
    ]
    jobs += [_generate_job(rng, job_id, "EXTRACTED") for job_id in JOB_IDS[:4]]
    events = []
    event_seq = -200_000
    event_time = datetime(2026, 1, 1, 23)
    for job in jobs:
        event_seq += rng.choice([1, 2, 40_000])
        event_time += timedelta(seconds=rng.choice([0, 0.25, 100, 300, -200]))
        events.append(
            {
                **job,
                "event_seq": event_seq,
                "event_time": _random_value(rng, [event_time]),
            }
        )
    events += rng.sample(events, 40)
    rng.shuffle(events)
    return events


def _generate_reviews(rng: random.Random) -> list[dict]:
    reviews = [
        {
            "card_number": _random_value(
                rng, [*CARDS[1:], "tested1", "tested2", "unused"]
            ),
            "txn_date": _random_value(
                rng, [_random_timestamp(rng).date()], [date(2025, 1, 6)]
            ),
            "is_fraud": _random_value(rng, [True, False, False]),
            "reviewed_at": _random_value(rng, [_random_timestamp(rng)]),
        }
        for _ in range(80)
    ]
    reviews += [{"card_number": card, "is_fraud": True} for card in ("k0", "k7")]
    return [
        {"review_id": review_id, **review} for review_id, review in enumerate(reviews)
    ]
