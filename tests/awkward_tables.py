"""Generate a small dataset covering the edge cases that the schemas allow.

All names, addresses and malformed lines are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_tables

WIDTH, HEIGHT = 0.027, 0.018
FIRST_ID = 5_000_000_000
NUM_CARDS = 700
SKEWED_ID = FIRST_ID + 3
FALLBACK_LOCATION = ("0.031", "0.021")

INVALID_COORDINATES = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "0,03",
    "1d",
    "0x1p-5",
    "0\n",
    "\t0",
    "1e4",
    "٣",
]
ADDRESSES = [
    "г. Казань",
    "Казань, ул. Лесная, 1",
    "казань",
    "Кaзань",
    "с. Дальнее",
    "",
    " ",
    None,
]
REMARKS = [
    None,
    "",
    "  ",
    '"a", b',
    "back\\slash\\",
    '\\"',
    "two\nlines\r\n",
    "\ttab",
    "#",
]
STREET_CODES = ["0700000000000"] * 4 + ["0700000010001", "700000010001", " ", "", None]

# The second timestamp falls in the daylight saving time gap for Europe/Berlin.
BURST_TIMES = [
    datetime(2023, 12, 31, 23, 20),
    datetime(2024, 3, 31, 2),
    datetime(2024, 2, 29, 23, 30),
]


def _format_edge(index: int, cell_size: float) -> str:
    return f"{index * cell_size:.6f}"


def _make_lattice(indices: range, width: float, height: float) -> list[tuple]:
    return [
        (
            _format_edge(ix, width),
            _format_edge(ix + 1, width),
            _format_edge(iy, height),
            _format_edge(iy + 1, height),
        )
        for ix in indices
        for iy in indices
    ]


def _make_area_grid(rng: random.Random) -> list[tuple]:
    """Build a grid around the origin with gaps, duplicates, an isolated cell and extreme cell sizes."""
    boxes = [
        box for box in _make_lattice(range(-6, 6), WIDTH, HEIGHT) if rng.random() > 0.08
    ]
    boxes += [("0.027", "0.054", "0.018", "0.036")] * 5 + [
        (" 2.7e-2", "+.054 ", "0.0180", "0.036")
    ]
    boxes += [(f"0.1{k:04d}", f"0.1{k + 1:04d}", "0.05", "0.05001") for k in range(20)]
    boxes += [("0.15", "2.5", "-1.5", "0"), ("-1", "0.1", "-0.1001", "-0.1")]
    boxes += [("-1", "-0.9", "1", "1.1")]
    boxes += [("1", "0", "0", "1"), ("0", "1", "1", "1"), (None,) * 4, ("",) * 4]
    boxes += [(coordinate, "1", "0", "1") for coordinate in INVALID_COORDINATES]
    rng.shuffle(boxes)
    return [(3 * index - 50, *box) for index, box in enumerate(boxes)]


def _random_time(rng: random.Random) -> datetime | None:
    if rng.random() < 0.04:
        return None
    if rng.random() < 0.4:
        minutes = rng.choice([0, 0, 5, 30, 60, 90, 121])
        delay = timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 1]))
        return rng.choice(BURST_TIMES) + delay
    return datetime(2023, 11, 1) + timedelta(seconds=rng.randrange(180 * 86400))


def _random_location(rng: random.Random) -> tuple:
    draw = rng.random()
    if draw < 0.33:
        return FALLBACK_LOCATION
    if draw < 0.5:
        return f"{rng.gauss(0.031, 0.002):.4f}", f"{rng.gauss(0.021, 0.002):.4f}"
    if draw < 0.6:
        return _format_edge(rng.randint(-6, 6), WIDTH), _format_edge(
            rng.randint(-6, 6), HEIGHT
        )
    if draw < 0.67:
        return rng.choice(INVALID_COORDINATES), rng.choice(
            ["0.02", *INVALID_COORDINATES]
        )
    if draw < 0.72:
        outliers = [
            ("-0.0", "0"),
            ("1.05", "-0.95"),
            ("-0.5", "2"),
            ("2.5", "-1"),
            ("9999", "-9999"),
        ]
        return rng.choice(outliers)
    return f"{rng.gauss(0, 0.07):.6f}", f" {rng.gauss(0, 0.05):.5e} "


def _make_geocodes(rng: random.Random) -> list[tuple]:
    card_ids = [
        FIRST_ID + rng.randrange(NUM_CARDS + 20) for _ in range(NUM_CARDS + 200)
    ]
    rows = [
        (card_id, rng.choice(REMARKS), rng.choice(REMARKS), *_random_location(rng))
        for card_id in [*card_ids, *[SKEWED_ID] * 25, None, None]
    ]
    return [*rows, *rows[:30], (None,) * 5]


def _make_members(rng: random.Random, count: int) -> list[tuple]:
    card_ids = [FIRST_ID + rng.randrange(NUM_CARDS + 20) for _ in range(count)]
    return [(card_id,) for card_id in [*card_ids, *[SKEWED_ID] * 6, None, None]]


def _make_geocode_lines(rng: random.Random) -> list[tuple]:
    templates = [
        '{id},"Казань, Лесная, 1",Kazan,{x},0.02',
        '{id},"корпус \\"Б\\", двор",,{x}, 2e-2 ',
        '{id},"",  ,{x},0.02',
        "{id},a,b,{x},0.02,",
        "{id},a,b,0,01,0,02",
        "{id},a,b,{x}",
        "{id},a,b,,",
        "{id},a,b,NaN,0.02",
        "-{id},a,b,{x},0.02",
        "{id}.5,a,b,{x},0.02",
        "99999999999999999999,a,b,{x},0.02",
        "#{id},a,b,{x},0.02",
        "id,address,translated_address,longitude,latitude",
        ",,,,",
        "",
        "   ",
    ]
    lines = []
    for file_id in (2, 3, 10, 11):
        for line_no in range(file_id == 3, 50):
            card_id = FIRST_ID + rng.choice([*range(12), 9000])
            text = rng.choice(templates).format(id=card_id, x=f"{rng.random():.4f}")
            lines.append(
                (file_id, line_no, "" if (file_id, line_no) == (10, 0) else text)
            )
    rng.shuffle(lines)
    return lines


def _random_matrix_entries(rng: random.Random, length: int) -> list:
    values = [
        0.0,
        0.0,
        -0.0,
        -1.0,
        0.1,
        2.5,
        1e-300,
        7e10,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    return [
        rng.choice(values)
        for _ in range(rng.choice([length, length, length + 1, 2, 0]))
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    grid_cells = _make_area_grid(rng)
    city_boxes = _make_lattice(range(-2, 7), WIDTH / 3, HEIGHT / 3)
    cell_ids = [row[0] for row in grid_cells[:30]] + [None, 10**9]
    cards = [
        (
            FIRST_ID + index,
            rng.choice(ADDRESSES),
            _random_time(rng),
            "я" * 40_000 if index == 3 else rng.choice(REMARKS),
            _random_time(rng),
            rng.choice(STREET_CODES),
        )
        for index in range(NUM_CARDS)
    ]
    weights = [0.0, 0.0, -1.0, 0.1, 2.5, 0.75, math.nan, math.inf, None]
    adjacency = [
        (
            matrix_id,
            row_no,
            rng.choice(cell_ids),
            rng.choices(weights, k=rng.choice(lengths)),
        )
        for matrix_id, lengths in ((1, [25, 27, 1, 0]), (2, [6, 8, 1, 0]))
        for row_no in range(lengths[0])
        if row_no != 2
    ]
    adjacency += [
        (3, 0, None, []),
        (4, 0, 1, [None]),
        (5, 0, 1, [0.1] * 3),
        (5, 1, 4, [0.1] * 4),
    ]
    columns = [
        (1, col_no, _random_matrix_entries(rng, 9)) for col_no in (7, 0, 1, 40, 3)
    ]
    columns += [(2, 0, []), (3, 5, [1.0]), (3, 2, [])]
    return write_tables(
        output_dir,
        cards=cards,
        card_accidents=_make_members(rng, 600),
        card_criminals=_make_members(rng, 300),
        card_sufferers=_make_members(rng, 400),
        geocodes=_make_geocodes(rng),
        geocode_lines=_make_geocode_lines(rng),
        grid_cells=grid_cells,
        city_cells=[(cell_id, *box) for cell_id, box in enumerate(city_boxes)],
        adjacency_rows=adjacency,
        matrix_columns=columns,
    )
