"""Synthetic valid and invalid input batches, as CSV lines without headers."""

from __future__ import annotations

from pathlib import Path

from cartwheel.schema import DATASETS

# Covers week 00, a week spanning two months, the same month in two years, all range bounds and sort ties.
CLEAN_EVENTS = """\
2023-01-01 09:00:00,1,view,main_page,,
2023-01-01 09:01:00,1,view,catalog,10,
2023-01-01 09:02:00,1,click,catalog,10,
2023-01-01 09:03:00,1,add,pdp,10,
2023-01-01 09:05:00,1,purchase,cart,10,101
2023-01-02 00:00:00,2,purchase,cart,20,102.0
2023-01-30 12:00:00,3,view,search,30,
2023-01-30 12:01:00,3,click,search,30,
2023-01-30 12:02:00,3,click,recommendations,31,
2023-01-30 12:03:00,3,add,pdp,30,
2023-01-31 12:00:00,3,purchase,cart,30,103
2023-02-01 12:00:00,3,purchase,cart,31,104
2023-12-31 10:00:00,1,view,catalog,500,
2023-12-31 23:59:59,1,purchase,cart,500,105
2024-01-01 00:00:00,4,view,catalog,1,
2024-01-01 00:01:00,4,click,pdp,1,
2024-01-01 00:02:00,4,purchase,cart,1,106
2024-01-02 08:00:00,5,view,catalog,,
2024-01-02 09:00:00,6,view,pdp,7,
2024-01-02 10:00:00,10000,view,main_page,,
"""
CLEAN_ORDERS = """\
2023-01-01 09:05:00,1,10,101,100.00
2023-01-01 23:59:59,2,20,102,10.00
2023-01-31 12:00:00,3,30,103,250.50
2023-02-01 12:00:00,3,31,104,49.50
2023-12-31 23:59:59,1,500,105,1000.00
2024-01-01 00:02:00,4,1,106,39.50
"""

FAULTY_EVENTS = """\
2024-03-01 10:00:00,0,view,catalog,1,
2024-03-01 10:01:00,10001,click,pdp,501,
2024-03-01 10:02:00,7,View,checkout,0,
2024-03-01 10:03:00,7,view,cart,5,201
2024-03-01 10:04:00,7,purchase,cart,5,202
2024-03-01 10:05:00,7,purchase,cart,5,202
2024-03-01 10:06:00,8,purchase,cart,6,203
2024-03-01 10:07:00,8,purchase,cart,6,
2024-03-01T10:08:00,9,view,search,,
not-a-date,,,,,206
"""
FAULTY_ORDERS = """\
2024-03-01 10:03:00,7,5,201,9.99
2024-03-01 10:03:00,7,6,201,20.00
2024-03-01 10:04:00,7,5,202,1000.01
,8,6,204,50.00
not-a-date,8,,205,
"""


def write_delivery(
    output_dir: Path, events: str = CLEAN_EVENTS, orders: str = CLEAN_ORDERS
) -> list[str]:
    """Write the events and orders CSV files with headers and return their paths."""
    paths = [output_dir / f"{dataset.name}.csv" for dataset in DATASETS]
    for path, dataset, lines in zip(paths, DATASETS, (events, orders)):
        path.write_text(",".join(dataset.fields) + "\n" + lines)
    return [str(path) for path in paths]
