"""A small edge-case dataset with ties, nulls, duplicates, boundary values and malformed documents.

All data, including the corrupt records, is synthetic. Values are sampled from short lists so that
collisions are frequent.
"""

import json
from datetime import timedelta
from random import Random

from tests.support import parse_utc

MISSING = object()

USER_IDS = [*[f"u{n}" for n in range(25)], "U1", "u1 ", "", "ü"]
BARCODES = [
    *[f"{n:03d}" for n in range(30)],
    "7",
    " 007 ",
    "0",
    "000",
    "",
    "UNKNOWN",
    "é1",
    "😀5",
]
NAMES = [
    *[
        "Acme",
        "ACME",
        "Ac me",
        "Acne",
        "Acmes",
        "cme",
        "Ac😀e",
        "Zed",
        "zed",
        "Zed Co",
        "Z",
        "Y",
    ],
    *["Ünï", "Bolt", "Bolts", "Nut", "Orchard", "Quay", "￿", "😀", " ", "UNKNOWN"],
]
CODES = [
    "ACME",
    "acme",
    "Zed",
    "ZED CO",
    "zed-co",
    "BOLT",
    "NUT",
    "A",
    "%",
    "_",
    "é",
    "",
    "UNKNOWN",
]
DESCRIPTIONS = [
    *[
        "ACME chips",
        "acme chips",
        " Acme  chips\t",
        "Acmé™ dip, ½ gal",
        "ZED CO pizza",
        "zed.co",
    ],
    *[
        "Zed\nbolt",
        "BOLT & NUT",
        "peanut",
        "100% Juice (1.5 l)",
        "100x juice",
        "2% milk",
        "???",
    ],
    *[
        'say "hi"',
        "back\\slash",
        "a\r\nb",
        "\r",
        "#1",
        "unknown",
        "ＺＥＤ",
        "😀",
        "\x1cpad\x1f",
    ],
    *["NULL", '""', "", "ITEM NOT FOUND", "x" * 255, "é" * 252 + " NUT", None],
]
STATUSES = [
    "FINISHED",
    "FINISHED",
    "ACCEPTED",
    "REJECTED",
    "REJECTED",
    "finished",
    " REJECTED",
    "",
    None,
]
AMOUNTS = [
    "1.00",
    "1.00",
    "2.00",
    "2.50",
    "0.40",
    "-0.40",
    "-0.50",
    "0",
    "5.00",
    "5.01",
    "0.19",
    None,
]
LINE_NUMBERS = [
    "1",
    "007",
    "123456789",
    "1234567890",
    "-1",
    " 1",
    "1\n",
    "١",
    "A1",
    "",
    None,
]
TIMESTAMPS = [
    *[
        "2024-06-30 23:59:59.499",
        "2024-06-15 12:00:00",
        "2024-06-15 12:00:00.400",
        "2024-06-01",
    ],
    *["2024-05-31 23:59:59.500", "2024-05-20", "2024-05-12 23:59:59.600", "2024-05-05"],
    *[
        "2024-03-31 23:59:59.500",
        "2024-03-31 10:00:00",
        "2024-03-10 10:30:00",
        "2024-02-29",
    ],
    *[
        "2023-12-31 23:59:59.500",
        "2023-12-01",
        "2023-11-05 08:30:00",
        "2023-11-05 09:30:00",
    ],
    *["1970-01-01", "1969-12-31 23:59:58.500", None],
]

JSON_NUMBERS = [
    *[
        1,
        2,
        2.5,
        -3,
        0.005,
        1e2,
        "1",
        "2.50",
        " 4.50 ",
        "450e-2",
        "+.5",
        "5.",
        "-0.005",
        "1e9",
        "3e9",
    ],
    *["1e30", "", "n/a", "NaN", "2d", "$4.50", "4,50", True, [1], {}, None, MISSING],
]
INVALID_DATES = [
    *[
        {},
        {"$date": "2024-06-01"},
        {"$date": 1.5e12},
        {"$date": None},
        {"$date": 10**17},
    ],
    *[{"date": 0}, 1717200000000, "yesterday", [], None, MISSING],
]
INVALID_STRINGS = [7, True, ["a"], {"a": 1}, None, MISSING, MISSING]
MALFORMED_LINES = [
    *["", " ", "[]", "null", "7", '"text"', "not json", '{"_id": {"$oid": "cut', "{}"],
    *[
        '{"_id": "plain"}',
        '{"_id": {"$oid": 7}}',
        '{"_id": {"$oid": null}}',
        '{"_ID": {"$oid": "r1"}}',
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return (
        _generate_staging_tables(rng)
        | _generate_raw_tables(rng)
        | {"keyword_rules": _build_keyword_rules()}
    )


def _build_keyword_rules() -> list[dict]:
    rules = [
        (30, "acme", "Acme"),
        (10, "ACME CH", "Acme Chips"),
        (20, "100% j", "Juice"),
    ]
    rules += [(40, "(1.5 l)", "Bottle"), (50, "d.c", "Zed"), (60, "é", "Acme")]
    return [dict(zip(("rule_id", "keyword", "label"), rule)) for rule in rules]


def _generate_staging_tables(rng: Random) -> dict[str, list[dict]]:
    def make_row(**choices: list) -> dict:
        return {column: rng.choice(values) for column, values in choices.items()}

    states = ["WI", "wi", "Wisconsin", "UNKNOWN", "", None]
    users = [
        make_row(
            user_id=[user_id],
            created_date=TIMESTAMPS,
            last_login=TIMESTAMPS,
            state=states,
        )
        | make_row(role=["CONSUMER"], active=[True, False, None])
        for user_id in USER_IDS[5:]
    ]
    brands = [
        make_row(
            brand_id=[f"b{n}"],
            barcode=BARCODES[4:24] + BARCODES[-6:],
            brand_code=CODES,
            name=NAMES,
        )
        | make_row(
            category=["Snacks", "snacks", "UNKNOWN"],
            category_code=["S", "S", "c" * 226],
        )
        | make_row(
            cpg_id=["m1", "m2", "UNKNOWN"],
            cpg_ref=["Cogs"],
            top_brand=[True, False, None],
        )
        for n in range(40)
    ]
    date_cols = [
        "create_date",
        "date_scanned",
        "finished_date",
        "modify_date",
        "points_awarded_date",
    ]
    numeric_cols = [
        "bonus_points_earned",
        "points_earned",
        "purchased_item_count",
        "total_spent",
    ]
    receipts, items = [], []
    for n in range(260):
        receipt = (
            make_row(
                receipt_id=[f"r{n}"],
                user_id=[*USER_IDS, None],
                rewards_receipt_status=STATUSES,
            )
            | make_row(**dict.fromkeys([*date_cols, "purchase_date"], TIMESTAMPS))
            | make_row(**dict.fromkeys(numeric_cols, [*AMOUNTS, "99999999.99"]))
            | make_row(bonus_points_earned_reason=[*DESCRIPTIONS, "é" * 32_768])
        )
        if n % 12 == 11:
            receipt |= {
                name: receipts[-1][name] for name in ("purchase_date", "total_spent")
            }
            line_items = [
                item for item in reversed(items) if item["receipt_id"] == f"r{n - 1}"
            ]
        else:
            line_items = [_generate_line_item(rng) for _ in range(rng.randrange(6))]
            line_items += line_items[: rng.randrange(2)]
        receipts.append(receipt)
        items += [item | {"receipt_id": receipt["receipt_id"]} for item in line_items]
    return {
        "stg_users": users + rng.choices(users, k=15),
        "stg_brands": brands,
        "stg_receipts": receipts[10:],
        "stg_items": items,
    }


def _generate_line_item(rng: Random) -> dict:
    barcode = rng.choice([*BARCODES, None, None])
    # Adjacent barcodes share a description, which links them transitively.
    shared_description = f"shelf {BARCODES.index(barcode or '') + rng.randrange(2)}"
    return {
        "barcode": barcode,
        "description": rng.choice([rng.choice(DESCRIPTIONS), shared_description]),
        "final_price": rng.choice(AMOUNTS),
        "item_price": rng.choice([*AMOUNTS, "1500.00"]),
        "quantity_purchased": rng.choice(AMOUNTS),
        "partner_item_id": rng.choice(LINE_NUMBERS),
    }


def _generate_raw_tables(rng: Random) -> dict[str, list[dict]]:
    dates = [
        {"$date": round(parse_utc(ts).timestamp() * 1000)} for ts in TIMESTAMPS if ts
    ]
    dates = dates * 2 + INVALID_DATES
    flags = [True, False, "true", 1, None, MISSING]

    def sample_fields(**choices: list) -> dict:
        sampled = [(key, rng.choice(values)) for key, values in choices.items()]
        rng.shuffle(sampled)
        return {key: value for key, value in sampled if value is not MISSING}

    def make_json_line(ids: list[str], **choices: list) -> str:
        if rng.random() < 0.12:
            return rng.choice(MALFORMED_LINES)
        record = sample_fields(
            _id=[{"$oid": object_id} for object_id in ids], **choices
        )
        return rng.choice(["", " "]) + json.dumps(
            record, ensure_ascii=rng.random() < 0.5
        )

    def make_item() -> object:
        record = sample_fields(
            barcode=BARCODES + INVALID_STRINGS,
            description=DESCRIPTIONS + INVALID_STRINGS,
            partnerItemId=LINE_NUMBERS + INVALID_STRINGS,
            **dict.fromkeys(
                ["finalPrice", "itemPrice", "quantityPurchased"], JSON_NUMBERS
            ),
        )
        return (
            record
            if rng.random() < 0.9
            else rng.choice([None, 3, "text", [record], {}])
        )

    def make_receipt() -> str:
        date_fields = [
            "createDate",
            "dateScanned",
            "finishedDate",
            "modifyDate",
            "pointsAwardedDate",
        ]
        numeric_fields = [
            "bonusPointsEarned",
            "pointsEarned",
            "purchasedItemCount",
            "totalSpent",
        ]
        line_items = [make_item() for _ in range(rng.randrange(5))]
        return make_json_line(
            [f"r{n}" for n in [*range(70), *range(300, 340)]],
            userId=USER_IDS + INVALID_STRINGS,
            rewardsReceiptStatus=STATUSES * 2 + INVALID_STRINGS,
            bonusPointsEarnedReason=DESCRIPTIONS + INVALID_STRINGS,
            rewardsReceiptItemList=[line_items] * 12
            + [{"barcode": "001"}, "[]", None, MISSING],
            extra=[
                {"deep": {"er": [[1, {"x": None}], []]}},
                {"Deep": {}},
                {},
                1,
                MISSING,
                MISSING,
            ],
            USERID=["u1", MISSING, MISSING],
            **dict.fromkeys([*date_fields, "purchaseDate"], dates),
            **dict.fromkeys(numeric_fields, JSON_NUMBERS),
        )

    def make_brand() -> str:
        cpg_refs = [
            {"$id": {"$oid": "m1"}, "$ref": "Makers"},
            {"$id": {"$oid": ""}, "$ref": ""},
        ]
        return make_json_line(
            [f"b{n}" for n in range(25, 70)],
            barcode=BARCODES + INVALID_STRINGS,
            name=[*NAMES, "Zed's & Sons™", "", *INVALID_STRINGS],
            brandCode=[*CODES, "007", "1.5", "***", *INVALID_STRINGS],
            category=["Beer & Wine", " Café ", "!!!", "", *INVALID_STRINGS],
            categoryCode=["frozen  food", " ", "", *INVALID_STRINGS],
            cpg=[*cpg_refs, {"$ref": "Cogs"}, {}, "m1", None, MISSING],
            topBrand=flags,
        )

    def make_user() -> str:
        return make_json_line(
            USER_IDS[:18] + [f"new{n}" for n in range(30)],
            createdDate=dates,
            lastLogin=dates,
            state=["WI", "", *INVALID_STRINGS],
            role=["consumer", "staff", None, MISSING],
            active=flags,
        )

    def make_export(make_doc, count: int) -> list[dict]:
        docs = [make_doc() for _ in range(count)]
        docs += rng.choices(docs, k=count // 5)
        return [{"line_id": 10 * n, "doc": doc} for n, doc in enumerate(docs)]

    delays = [timedelta(0), timedelta(hours=72), timedelta(hours=72, milliseconds=1)]
    feed = [
        {
            "message_id": message_id,
            "published_at": parse_utc(rng.choice(TIMESTAMPS[:6])) + rng.choice(delays),
            "doc": make_receipt() if rng.random() < 0.97 else None,
        }
        for message_id in rng.sample(range(1000), 300)
    ]
    return {
        "receipt_export": make_export(make_receipt, 100),
        "brand_export": make_export(make_brand, 50),
        "user_export": make_export(make_user, 60),
        "receipt_feed": feed + rng.choices(feed, k=60),
    }
