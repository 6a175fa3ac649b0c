"""Small edge-case input tables. All data, including the malformed text, is synthetic.

Values are sampled from short lists so that ties, duplicates and nulls are common. The data is
skewed (one barcode and one block hold a third of the rows), and many timestamps fall exactly on a
boundary used by a query.
"""

import json
from datetime import date, timedelta
from random import Random

from depotflow.schemas import WRITEOFF
from tests.support import at

SERVICE_LABEL = 39_900_000_001
LARGEST_ID = 2**63 - 1

_BARCODES = [0, -1, LARGEST_ID, *range(101, 131)]
_STATES = 2 * ["RCV", "STO", "DLV"] + ["", " ", "dlv", "STO ", "Q'X", "РАК", "😀", "ﬁ"]
_NAMES = [None, "", " ", "Zoë", "Zoë", "zoë", "Яна", "😀", "ﬁ"]
_BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "2024-06-01",
        "2024-06-13 16:00",
        "2024-06-15",
        "2024-06-17",
        "2024-06-24",
        "2024-07-01",
        "2024-07-08",
        "2024-07-09",
        "2024-07-15",
    )
]
_OFFSET_SECONDS = [0, 0, 0, -1, 1, 1800, 1801, -3600, 7200, -86400]
# The Unix epoch, a pre-epoch time, a time in New York's DST gap, and a far-future time.
_EDGE_CASE_TIMESTAMPS = [
    at("1970-01-01"),
    at("1969-12-31 23:59"),
    at("2024-03-10 02:30"),
    at("2025-05-05"),
]

_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"ping",
    b"17",
    b"null",
    b"{}",
    b'"{}"',
    b'[{"office_id":1,"wh_id":1,"isdeleted":true}]',
    b'{"office_id":1,"wh_id":1,"isdeleted":true',
    b'{"office_id":1,"wh_id":1,"isdeleted":true,"entry":"\xff"}',
    b'{"OFFICE_ID":1,"wh_id":1,"isdeleted":true}',
    b'{"zone":{"office_id":1},"wh_id":1,"isdeleted":true}',
    b'{"office_id":1e0,"wh_id":1,"isdeleted":true}',
    b'\n\t{ "\\u006fffice_id" : 2 , "isdeleted" : false , "wh_id" : 3 , "" : [ ] }',
    b'{"shk_id":101,"tare_id":7,"office_id":1,"wh_id":1,"isdeleted":true}',
    b'{"shk_id":101,"tare_id":7}',
]
_MISTYPED_VALUES = [None, "7", 1.0, 1.5, True, 1, 2**63, -1, 65536, [1], {"a": 1}]

_CSV_LINES = [
    "office_id,office_name,open_date",
    "1,Plain,2020-01-31",
    '2,"Comma, inside",',
    '"3","Say ""when""","2021-02-28"',
    "",
    "4,,2020-01-01",
    '5,"",""',
    "6, padded ,2024-02-29",
    "007,#Zeros\\,2020-01-01",
    "office_id,office_name,open_date",
    "1,Listed again,2019-12-31",
    f'8,"{"long, " * 3000}",2020-01-01',
    f"{LARGEST_ID},Largest,2020-01-01",
    f"{LARGEST_ID + 1},Too large,2020-01-01",
    '9,"Unclosed,2020-01-01',
    '9,Unclosed,"2020-01-01',
    "9,Too few",
    "9,Too,many,2020-01-01",
    "9,Trailing comma,2020-01-01,",
    " ",
    ",,",
    "-9,Negative,2020-01-01",
    " 9,Padded id,2020-01-01",
    "٩,Other digits,2020-01-01",
    "9,No such day,2023-02-29",
    "9,Short date,2020-1-1",
    "9,Padded date,2020-01-01 ",
]

_BAD_TUPLES = [
    None,
    (None, "2024-07-15 08:00:00", "RCV"),
    ("1", None, "RCV"),
    ("1", "2024-07-15 08:00:00", None),
    *[
        (text, "2024-07-15 08:00:00", "RCV")
        for text in ("", " 1", "1\n", "+1", "1.0", str(2**63))
    ],
    *[
        ("1", text, "RCV")
        for text in (
            "2024-07-15",
            "2024-07-15T08:00:00",
            "2024-07-15 08:00:00.0",
            "2024-07-15 24:00:00",
            "2024-02-30 08:00:00",
            "2024-7-15 08:00:00",
        )
    ],
]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def random_barcode():
        return SERVICE_LABEL if rng.random() < 1 / 3 else choice(_BARCODES)

    def random_boundary_ts():
        return choice(_BOUNDARY_TIMESTAMPS) + timedelta(seconds=choice(_OFFSET_SECONDS))

    def random_event_ts():
        return (
            choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.08
            else random_boundary_ts()
        )

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_id():
        return choice([None, 0, -1, 1, 1, 1, 2, 3, 4, 5])

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    def make_topic_rows(make_message):
        payloads = list(_MALFORMED_PAYLOADS)
        for _ in range(150):
            message = {
                k: choice(_MISTYPED_VALUES) if rng.random() < 0.1 else v
                for k, v in make_message().items()
            }
            payloads.append(
                json.dumps(message, ensure_ascii=choice([True, False])).encode()
            )
        payloads = with_duplicates(payloads)
        offsets = rng.sample(range(2**32, 2**32 + 2 * len(payloads)), len(payloads))
        return [
            (
                choice([0, 0, 0, 5]),
                offset,
                random_boundary_ts() + timedelta(milliseconds=choice([0, 1])),
                payload,
            )
            for offset, payload in zip(offsets, payloads)
        ]

    def make_place_message():
        return {
            "place_cod": rng.randrange(-1, 25),
            "place_name": choice(_NAMES),
            "office_id": choice([0, 1, 1, 2, 3, 4, 5, LARGEST_ID]),
            "wh_id": choice([0, 1, 1, 2, 3, 65535]),
            "isdeleted": rng.random() < 0.3,
            "entry": choice(["", "import", 'a "quoted"\nline']),
        }

    def make_insert_tuples():
        valid_tuple = (
            choice(["7", "-1", "007", str(-(2**63))]),
            str(random_event_ts()),
            choice(_STATES),
        )
        return [valid_tuple] * choice([1, 2, 5])

    def make_writeoff_row(dt_last):
        ids = {name: random_id() for name in WRITEOFF.names}
        names = {name: choice(_NAMES) for name in WRITEOFF.names if "name" in name}
        overrides = {
            "shk_id": maybe_null(choice([random_barcode(), rng.randrange(200, 600)])),
            "wbsticker_id": maybe_null(rng.randrange(-5, 600)),
            "place_cod": maybe_null(rng.randrange(-1, 9)),
            "state_id": maybe_null(choice(_STATES)),
            "dt_last": dt_last,
            "dt_writeoff": maybe_null(random_boundary_ts()),
        }
        return tuple((ids | names | overrides).values())

    scans = with_duplicates(
        [(random_barcode(), random_event_ts(), choice(_STATES)) for _ in range(300)]
    )
    # Add six items whose routes serialize identically, though half contain the separator in a state.
    for item_id in range(201, 207):
        route = ["RCV>STO", "DLV"] if item_id % 2 else ["RCV", "STO", "DLV"]
        scans += [
            (item_id, _BOUNDARY_TIMESTAMPS[step], state)
            for step, state in enumerate(route)
        ]
    rng.shuffle(scans)
    inserts = [None, [], *[make_insert_tuples() for _ in range(15)]]
    inserts += [[*make_insert_tuples(), bad_tuple] for bad_tuple in _BAD_TUPLES]
    dates = [date(2020, 1, 1), date(2020, 1, 31), date(1970, 1, 1), None]
    return {
        "item_state_log": [
            (
                3 * seq,
                *scan,
                choice(
                    [
                        random_boundary_ts(),
                        scan[1] + timedelta(seconds=choice(_OFFSET_SECONDS)),
                    ]
                ),
            )
            for seq, scan in enumerate(scans)
        ],
        "stored_item_states": [
            (seq, choice([random_barcode(), 150]), random_event_ts(), choice(_STATES))
            for seq in range(1000, 1080)
        ],
        "buffer_inserts": with_duplicates(
            [(n, random_boundary_ts(), batch) for n, batch in enumerate(inserts)]
        ),
        "place_topic": make_topic_rows(make_place_message),
        "tare_topic": make_topic_rows(
            lambda: {"shk_id": random_barcode(), "tare_id": choice([0, 101, 102, 103])}
        ),
        "item_tares": with_duplicates(
            [
                (
                    maybe_null(random_barcode()),
                    maybe_null(choice([0, *range(101, 140)])),
                )
                for _ in range(80)
            ]
        ),
        "lost_items": with_duplicates(
            [
                (
                    maybe_null(random_barcode()),
                    random_id(),
                    maybe_null(choice(_STATES)),
                    maybe_null(random_event_ts()),
                )
                for _ in range(45)
            ]
        ),
        "loss_mart_loads": [
            (
                choice([3, 4, 9, 10]),
                choice([0, 1, 2]),
                random_id(),
                maybe_null(choice(_STATES)),
            )
            for _ in range(150)
        ],
        "writeoff_records": with_duplicates(
            [make_writeoff_row(maybe_null(random_event_ts())) for _ in range(350)]
        ),
        "branch_offices": [
            (row_no, choice([None, 1, 1, 2, 3, 4]), choice(dates), random_boundary_ts())
            for row_no in range(20)
        ],
        "office_csv_lines": list(enumerate(_CSV_LINES, start=1)),
    }
