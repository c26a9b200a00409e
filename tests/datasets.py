"""Small source tables for tests. All rows are synthetic, including the malformed text."""

import random
from datetime import date, datetime, timedelta

# Small enough to compute every expected result by hand.
WORKED_EXAMPLE = {
    "menu": [(1, "sushi", "8"), (2, "gyoza", "6"), (3, "udon", "11")],
    "members": [("A", "2021-01-10"), ("B", "2021-01-15")],
    "restaurant_sales": [
        ("A", "2021-01-02", 2),
        ("A", "2021-01-02", 2),
        ("A", "2021-01-08", 1),
        ("A", "2021-01-08", 3),
        ("A", "2021-01-10", 3),
        ("A", "2021-01-10", 2),
        ("A", "2021-01-17", 3),
        ("B", "2021-01-05", 3),
        ("B", "2021-01-16", 1),
        ("B", "2021-01-31", 1),
        ("B", "2021-02-01", 3),
        ("C", "2021-01-03", 1),
        ("C", "2021-01-03", 2),
    ],
    "pizza_names": [(1, "Meatlovers"), (2, "Vegetarian"), (3, "Seasonal")],
    "pizza_recipes": [(1, "1, 2, 3"), (2, "3,4,5"), (3, "3")],
    "pizza_toppings": [
        (1, "Bacon"),
        (2, "BBQ Sauce"),
        (3, "Cheese"),
        (4, "Olives"),
        (5, "Peppers"),
    ],
    "runners": [
        (1, "2021-01-01"),
        (2, "2021-01-07"),
        (3, "2021-01-08"),
        (4, "2020-12-31"),
    ],
    "customer_orders": [
        (1, 11, 1, "", "", "2021-01-04 18:00:50"),
        (2, 12, 1, "3", "1, 4", "2021-01-05 12:00:00"),
        (2, 12, 1, "null", None, "2021-01-05 12:00:00"),
        (3, 12, 2, None, "", "2021-01-05 18:30:00"),
        (4, 11, 2, "4", "4", "2021-01-08 23:50:00"),
        (5, 13, 3, "", "1", "2021-01-09 12:15:00"),
        (5, 13, 2, "", "null", "2021-01-09 12:15:00"),
        (6, 13, 2, "3", "5", "2021-01-09 19:00:00"),
    ],
    "runner_orders": [
        (1, 1, "2021-01-04 18:10:10", "10km", "30 minutes", ""),
        (2, 1, "2021-01-05 12:21:00", "12.5 km", "25mins", None),
        (3, 2, "2021-01-05 18:42:00", "8", "15", "null"),
        (4, 2, "2021-01-09 00:05:00", "6.4km", "20 minute", " NULL "),
        (5, 2, "null", "null", "null", "Customer cancelled"),
        (6, 3, None, None, None, "Kitchen closed"),
    ],
}

MAX_ID = 2**63 - 1

_BLANKS = [None, "", " ", "null", "NULL", " Null "]
_TOKENS = [
    *"123456789",
    " 2",
    "3 ",
    "007",
    "1 0",
    "77",
    "",
    "none",
    "4;7",
    "-1",
    "+2",
    "4\n",
    "٣",
]
_BOUNDARY_TOKENS = [str(MAX_ID), str(MAX_ID + 1)]
_DISTANCES = [
    "6.4km",
    " 6.425 km ",
    "12",
    "0km",
    "-2.5",
    "999.99",
    "999.995",
    "6,4 km",
    "6KM",
    "n/a",
]
_DURATIONS = [
    "23",
    "9mins",
    "about 41 minutes",
    "0",
    "1.5 hours",
    "3000",
    "forgot",
    *_BOUNDARY_TOKENS,
]
_INVALID_TIMESTAMPS = [
    "pending",
    "2021-02-30 19:05:00",
    "2021-03-14",
    "2021-03-14T10:00:00",
    "2021-3-4 1:2:3",
]
_CANCELLATION_REASONS = [
    "Late",
    " late ",
    "LATE",
    "Éclair",
    'a, "b" \\ c\r\nd',
    "\tnull",
    *"abcdefghij",
]

_EDGE_CASE_LOOKUPS = {
    "menu": [
        (1, "sushi", "8.25"),
        (2, "Sushi", "6.10"),
        (3, "sushi", "0"),
        (4, None, "3.33"),
        (5, "éclair", None),
        (6, "udon ", "11.99"),
        (7, "unsold", "1"),
    ],
    "members": [
        ("A", "2021-01-10"),
        ("a", "2020-12-01"),
        ("B", "2021-01-31"),
        ("C", None),
        ("D", "2021-09-01"),
        ("E", "2021-01-24"),
        ("never bought", "2021-01-05"),
        ("unpriced", "2021-01-02"),
    ],
    "runners": [
        (1, "2021-01-01"),
        (2, "2020-12-24"),
        (3, None),
        (4, "2021-01-08"),
        (9, "2020-12-25"),
    ],
    "pizza_names": [
        (1, "Meatlovers"),
        (2, "vegetarian"),
        (3, "Meatlovers"),
        (4, "Vegetarian "),
        (5, None),
        (6, "No Recipe"),
        (7, "Étoile"),
        (8, "Nameless Topping"),
    ],
    "pizza_recipes": [
        (1, "1, 2, 3, 2"),
        (2, " 3,4,5,77, ask chef,"),
        (3, "6,7,8,9"),
        (4, "1"),
        (5, "1,2"),
        (7, None),
        (8, "6"),
        (9, "1,9"),
    ],
    "pizza_toppings": [
        (1, "Bacon"),
        (2, "BBQ Sauce"),
        (3, "bacon"),
        (4, "Bacon"),
        (5, "3 Seeds"),
        (6, None),
        (7, " Kale"),
        (8, "Épinard, wild"),
        (9, ""),
        (10, "柚子"),
        (11, "unused"),
        (MAX_ID, "last"),
    ],
}


def generate_edge_case_tables(seed: int, size: int = 300) -> dict[str, list[tuple]]:
    """Generate random tables with many nulls, duplicates, ties, orphan keys and malformed text."""
    rng = random.Random(seed)
    # The orders span the start of daylight saving time in North America.
    order_times = [
        datetime(2021, 3, 13, 20) + timedelta(minutes=10 * rng.randrange(300))
        for _ in range(size)
    ]
    return {
        **_EDGE_CASE_LOOKUPS,
        "restaurant_sales": _add_duplicates(rng, _generate_sales(rng, size)),
        "customer_orders": _add_duplicates(
            rng, _generate_order_lines(rng, order_times)
        ),
        "runner_orders": [
            (order_id, *_generate_dispatch(rng, ordered_at))
            for order_id, ordered_at in enumerate(order_times)
            if rng.random() < 0.9
        ],
        "runner_order_updates": _add_duplicates(
            rng, _generate_updates(rng, order_times)
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_sales(rng: random.Random, size: int) -> list[tuple]:
    customers = [None, "A", "A", "a", "A ", "B", "C", "D", "E", "F", ""]
    dates = [None, *(date(2020, 12, 20) + timedelta(days) for days in range(75))]
    products = [None, 1, 2, 3, 4, 5, 6, 99]
    return [
        ("undated", None, 1),
        ("unpriced", date(2021, 1, 1), 5),
        ("off the menu", date(2021, 1, 1), 99),
        *(
            (rng.choice(customers), rng.choice(dates), rng.choice(products))
            for _ in range(size)
        ),
    ]


def _generate_topping_list(rng: random.Random) -> str | None:
    if rng.random() < 0.5:
        return rng.choice(_BLANKS)
    return ",".join(
        rng.choices(_TOKENS + _BOUNDARY_TOKENS, k=rng.choice([1, 1, 1, 2, 2, 3, 12]))
    )


def _generate_order_lines(
    rng: random.Random, order_times: list[datetime]
) -> list[tuple]:
    lines = []
    for order_id, ordered_at in enumerate(order_times):
        customer_id = rng.randrange(12)
        later_time = ordered_at + timedelta(
            minutes=rng.randrange(90), microseconds=rng.randrange(10**8)
        )
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 5])):
            lines.append(
                (
                    order_id,
                    rng.choice([customer_id, customer_id, customer_id, None, 0]),
                    rng.choice([None, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 99]),
                    _generate_topping_list(rng),
                    _generate_topping_list(rng),
                    rng.choice([ordered_at, ordered_at, ordered_at, later_time, None]),
                )
            )
    return lines


def _generate_dispatch(rng: random.Random, ordered_at: datetime) -> tuple:
    pickup = ordered_at + timedelta(
        seconds=rng.choice([-90, 0, 59, 600, 600, 1200, 1830, 5400])
    )
    return (
        rng.choice([None, 1, 1, 2, 3, 4, 5, 6]),
        (
            str(pickup)
            if rng.random() < 0.8
            else rng.choice(_BLANKS + _INVALID_TIMESTAMPS + [None] * 4)
        ),
        rng.choice(_DISTANCES + _BLANKS[:4]),
        rng.choice(_DURATIONS + _BLANKS[:4]),
        (
            rng.choice(_BLANKS)
            if rng.random() < 0.8
            else rng.choice(_CANCELLATION_REASONS)
        ),
    )


def _generate_updates(rng: random.Random, order_times: list[datetime]) -> list[tuple]:
    updates = []
    for update_id in range(len(order_times)):
        order_id = rng.randrange(-10, len(order_times) // 2)
        is_deleted = rng.random() < 0.2
        dispatch = (
            (None,) * 5
            if is_deleted
            else _generate_dispatch(rng, order_times[order_id])
        )
        updates.append(
            (update_id, order_id, rng.choice(order_times[:4]), is_deleted, *dispatch)
        )
    return updates
