"""A small synthetic order database with as many edge cases as its key constraints allow.

Values are drawn from short lists, so ties and duplicates are common. Any non-key column may be
null, foreign keys may be orphaned, and IDs exceed 32 bits. The data is skewed: one hot customer,
order and product each account for a third of the rows in the referencing table.
"""

import random
from datetime import datetime, timedelta
from typing import Any

from salesloom import schemas

LARGE_INT = 2**53 + 1

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    "Kayak",
    "kayak",
    " Kayak ",
    "Café",
    "Café",
    'Oar, 6" "long"',
    '""',
    "back\\slash\\",
    "<b>R&D</b>",
    "two\nlines",
    "windows\r\nline\r",
    "#not a comment",
    "\U0001f6f6 canoe",
    "～ wave",
]
AMOUNTS = [
    None,
    "0",
    "0",
    "-7",
    "19.99",
    "19.99",
    "0.005",
    "250.125",
    "10000",
    "10000.0001",
]
DATES = [
    None,
    "0001-01-01",
    "2011-01-31 23:59:59.999999",
    "2012-12-31 23:59:59.999999",
    "2013-01-01",
    "2013-03-10 02:30",
    "2013-12-31 12:00",
    "2014-01-01",
    "2014-07-01",
    "2014-11-02 01:30",
    "2014-12-31 08:00",
    "2015-01-01",
]
EDIT_TIMES = [
    "2014-06-01",
    "2014-12-01",
    "2015-01-01",
    "2015-01-01 00:00:00.000001",
    "2015-01-13",
    "2015-01-20",
    "2015-02-01",
    "2015-02-03",
]
EXTRACT_TIMES = [
    "2015-01-02",
    "2015-01-02 14:00",
    "2015-01-15",
    "2015-02-01",
    "2015-02-10",
]

CSV_IDS = ["7", "007", "-3", '"12"', "9" * 18] * 4 + [
    "",
    "+1",
    " 1",
    "1.0",
    "9" * 19,
    "٣",
]
CSV_TIMES = ["2013-05-01 10:00:00.000", '"2012-02-29 23:59:59.999"'] * 8 + [
    "",
    "2013-02-29 10:00:00.000",
    "2013-05-01 24:00:00.000",
    "2013-05-01 10:00:60.000",
    "2013-5-1 10:00:00.000",
    "2013-05-01 10:00:00",
    "0000-01-01 00:00:00.000",
]
CSV_AMOUNTS = ["5", "-0.0001", '"12.50"', "9" * 15] * 5 + [
    "",
    "1.",
    ".5",
    "1e3",
    "1.23456",
    "n/a",
]
CSV_TEXTS = [
    "",
    '""',
    " x ",
    '"a,b"',
    '""""',
    '"say ""hi"""',
    "\\",
    '"\\"',
    "#",
    " ",
] * 4 + [
    'stray"quote',
    '"open',
    '"a"b',
    ' "padded"',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict[str, Any]]]:
    """Generate rows for every declared table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [LARGE_INT + n for n in range(40)]
    product_ids = [LARGE_INT + n for n in range(-30, 40)]
    order_ids = [-5, *range(1, 120), *range(LARGE_INT, LARGE_INT + 60)]

    def sample_skewed_key(ids: list[int]) -> int | None:
        return ids[0] if rng.random() < 1 / 3 else choice([*ids, None, None, 404, 405])

    def make_order(order_id: int) -> dict[str, Any]:
        random_date = datetime(2011, 1, 1) + timedelta(hours=rng.randrange(35_000))
        return {
            "sales_order_id": order_id,
            "revision_number": choice([None, 1, 2]),
            "order_date": choice([choice(DATES), random_date]),
            "status": choice([None, 1, 6]),
            "online_order_flag": choice([None, True, False]),
            "sales_order_number": choice(TEXTS),
            "purchase_order_number": choice(TEXTS),
            "customer_id": sample_skewed_key(customer_ids),
            "sales_person_id": choice([None, *range(9)]),
            "sub_total": choice([*AMOUNTS, "0.01", "20"]),
            "total_due": choice(AMOUNTS),
            "order_comment": choice([*TEXTS, "long, " * 5_000]),
            "modified_date": choice([None, *EDIT_TIMES[:5]]),
        }

    changes = {
        (order_id, extracted_at): make_order(order_id)
        | {"modified_date": choice(EDIT_TIMES), "extracted_at": extracted_at}
        for order_id in [*order_ids[:60], 404, 500, 501, 502]
        for extracted_at in rng.sample(EXTRACT_TIMES, rng.randrange(1, 5))
    }
    versions = list(changes.values())
    return {
        "order_header": [make_order(order_id) for order_id in order_ids],
        "order_header_changes": versions
        + rng.choices(versions, k=30)
        + versions[:1] * 90,
        "order_detail": [
            {
                "sales_order_detail_id": LARGE_INT - n,
                "sales_order_id": sample_skewed_key(order_ids[:-20]),
                "order_qty": choice([None, 0, -1, 1, 2, 32_767]),
                "product_id": sample_skewed_key(product_ids[:-5]),
                "unit_price": choice(AMOUNTS),
                "unit_price_discount": choice([None, 0, 1, 15, "-0.1"]),
                "line_total": choice([*AMOUNTS, "0.000001"]),
            }
            for n in range(900)
        ],
        "sales_customer": [
            {
                "customer_id": customer_id,
                "person_id": choice([None, 1]),
                "store_id": choice([None, LARGE_INT]),
            }
            for customer_id in [*customer_ids, 1, 2]
        ],
        "product": [
            {
                "product_id": product_id,
                "name": choice(TEXTS),
                "product_subcategory_id": choice([None, *range(15)]),
                "standard_cost": choice(AMOUNTS),
            }
            for product_id in product_ids
        ],
        "product_subcategory": [
            {
                "product_subcategory_id": n,
                "name": choice(TEXTS),
                "product_category_id": category_id,
            }
            for n, category_id in enumerate([None, 404, 0, 0, 0, 0, *range(8)])
        ],
        "product_category": [
            {"product_category_id": n, "name": name}
            for n, name in enumerate(
                ["Boats", "Boats", "boats ", None, "", *TEXTS[8:12]]
            )
        ],
        "product_inventory": [
            {
                "product_id": product_id,
                "location_id": location_id,
                "quantity": choice([None, 0, -2, 2**31 - 1]),
            }
            for location_id in (1, 2, LARGE_INT)
            for product_id in rng.sample([*product_ids, 404], 40)
        ],
        "order_header_csv": _generate_csv_export(
            rng,
            schemas.ORDER_HEADER.names,
            sales_order_id=CSV_IDS,
            order_date=CSV_TIMES,
            purchase_order_number=CSV_TEXTS,
            customer_id=CSV_IDS,
            total_due=CSV_AMOUNTS,
            order_comment=CSV_TEXTS,
        ),
        "order_detail_csv": _generate_csv_export(
            rng,
            schemas.ORDER_DETAIL.names,
            order_qty=[*CSV_IDS, "99999"],
            product_id=CSV_IDS,
        ),
        "product_csv": _generate_csv_export(
            rng, schemas.PRODUCT.names, product_id=CSV_IDS, name=CSV_TEXTS
        ),
    }


def _generate_csv_export(
    rng: random.Random, columns: list[str], **choices: list[str]
) -> list[dict]:
    """Generate CSV lines with valid and deliberately corrupted fields, plus headers, blanks and noise."""
    records = [
        ",".join(rng.choice(choices.get(column, ["", "x"])) for column in columns)
        for _ in range(300)
    ]
    header = ",".join(columns)
    noise = [
        "",
        "   ",
        "\t",
        "-- resumed --",
        f'"{columns[0]}",x',
        f"{columns[0]}s",
        columns[0],
    ]
    malformed = [records[0][:9], f"{records[1]},", records[2].replace(",", "", 1)]
    lines = [header, *records, *noise, header, *malformed, *records[:40]]
    return [
        {
            "line_id": line_id,
            "file_name": f"part_{line_id // 200}.csv",
            "line_text": line,
        }
        for line_id, line in enumerate(lines)
    ]
