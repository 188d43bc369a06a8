"""Generate edge-case tables that still satisfy the warehouse constraints.

All data is synthetic, and much of the text is deliberately malformed.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from lotwise import plant
from lotwise.schemas import (
    DATE_COLUMNS,
    MACHINE_COLUMNS,
    MACHINE_ROLES,
    STATUS_COLUMNS,
    UNIT_COLUMNS,
    YIELD_COLUMNS,
)
from tests.support.workbooks import make_workbooks

_INVALID_NUMBERS = [
    *(None, None, "", " ", "n/a", "NaN", "Infinity"),
    *("1d", "0x1p3", "1 000", "\u0663", "1e", ".", "1e18", "1.2.3"),
]
_INVALID_DATES = [
    None,
    None,
    "TBA",
    "2026-02-30",
    "2026-1-5",
    "13/1/2026",
    "2026-01-05T08:00:00",
    "2026-01-05 24:00:00",
]
_REMARKS = [
    None,
    "done",
    "DONE",
    "Done ",
    "hold",
    "n/a",
    'said "ok", \\ twice',
    "one\ntwo\r\nthree\r",
    "maß",
    "#1",
]
_MACHINES = [
    "Drum 1",
    "drum 1",
    "PRESS A",
    "press a ",
    "Straße 2",
    "PAN É",
    "pan é",
    "(none)",
    "ALL",
    "FILLER 𝟙",
]
_GENERICS = [
    *(
        "ZINC (AS OXIDE)",
        "ZINC OXIDE",
        "Zinc oxide ",
        "ZINK OXIDE",
        "ZINK OXID",
        "ZYNK OXID",
    ),
    *(
        "ALPHAMINE",
        "ALPHAMINE\xa0",
        "AS",
        "+",
        "É",
        "\uffee",
        "😀",
        "LONG " * 8,
        "LONG " * 8 + "😀",
        "B1",
        "B6",
        "B",
    ),
]
_PRODUCT_NAMES = [
    "ALPHA",
    "alpha",
    "BETA (LAYER 1)",
    "BETA (LAYER 2)",
    "GAMMA ",
    " ",
    "ÉTA",
]

# Maps each column group to (values accepted on load, values rejected on load).
_CELLS = {
    ("product_name",): (_PRODUCT_NAMES + ["N" * 255], [None, "N" * 256]),
    ("generic_name",): (_GENERICS, [None, "G" * 256]),
    ("dosage_form",): (list(plant.DOSAGE_FORMS), [None, "tablet", "CAPSULE "]),
    ("batch_size",): (
        ["1000", "1000", "1000.0", "1e3", " +800\u3000", "20000", "9999999999"],
        [
            None,
            "0",
            "-0.0",
            "-5",
            "10.5",
            "1e-30",
            "10000000000",
            "999999999999999999",
            "1,000",
        ],
    ),
    ("lot_number",): ([None, "L1", "L2", "😀" * 50], ["L" * 51]),
    MACHINE_COLUMNS: (
        [None, None, *_MACHINES, "C/o toll", "see LogBook " * 30],
        ["M" * 256, "ß" * 200],
    ),
    DATE_COLUMNS: (
        [
            *_INVALID_DATES,
            "2023-01-01",
            "2030-12-31 23:59:59",
            "2/29/2024",
            "01/05/2026",
            "\xa02026-03-04\t",
            "0000-01-01",
        ],
        ["2022-12-31", "1/1/2031", "1582-10-10", "0001-01-01", "9999-12-31"],
    ),
    UNIT_COLUMNS: (
        [*_INVALID_NUMBERS, "0", "2.5", "3.5", "769.72", " 980 ", "9.6215E+02", "990."],
        ["-1", "1e10", "5000"],
    ),
    YIELD_COLUMNS[:-1]: (
        [
            *_INVALID_NUMBERS,
            "97%",
            "0",
            "1",
            "1.0001",
            "1.5",
            ".96215",
            "0.962149999999",
            "0.9701",
            "0.9702",
            "97e-2",
        ],
        ["-0.00005", "1.50001", "97", "1e12"],
    ),
    ("coating_yield",): (
        [
            *_INVALID_NUMBERS,
            "96,215%",
            "96.215",
            "\xa099.65 %\t",
            "0,97",
            "10.5",
            "150",
            "1,234.5",
            "0.9701",
        ],
        ["5%", "10", "150.01", "-96%"],
    ),
    STATUS_COLUMNS: (_REMARKS, ["remark " * 900]),
}


def _generate_sheet(rng: Random) -> list[dict]:
    """Generate skewed rows: a third share one file and a third one job order. Every third file has invalid cells."""
    files = [
        "big.xlsx",
        "Z.xlsx",
        "_hidden.xlsx",
        ".dot.xlsx",
        "é 1%20.xlsx",
        "\uffee.xlsx",
        "😀.xlsx",
        "a*[b]:c.xlsx",
    ]
    files += [f"week {number}.xlsx" for number in range(28)]
    received_at = {
        name: datetime(2026, 3, 1, 23, 30) + timedelta(hours=rng.randrange(200))
        for name in files
    }
    rows = []
    for row_number in range(2, 500):
        name = files[0] if row_number % 3 == 0 else rng.choice(files)
        error_rate = 0.04 if files.index(name) % 3 == 1 else 0
        row = {
            "source_file": name,
            "source_row": row_number,
            "received_at": received_at[name],
        }
        for columns, (accepted, rejected) in _CELLS.items():
            row |= {
                column: rng.choice(rejected if rng.random() < error_rate else accepted)
                for column in columns
            }
        accepted, rejected = [
            "JO-1",
            f"JO-{rng.randrange(150)}",
            f"jo-{rng.randrange(150)} ",
        ], [None, "J" * 51]
        rows.append(
            row
            | {
                "jo_number": rng.choice(
                    rejected if rng.random() < error_rate * 2 else accepted
                )
            }
        )
    rng.shuffle(rows)
    return rows


def _generate_fact_row(
    rng: Random,
    job_order: dict,
    products: list[dict],
    machines: list[dict],
    blend_date: date,
) -> dict:
    def maybe_null(value: object) -> object:
        return value if rng.random() < 0.85 else None

    stage_date = blend_date + timedelta(rng.choice([-3, 0, 0, 0, 1, 5, 21, 22, 60]))
    yield_bps = rng.choice([9500, 9599, 9600, 9650, 9700, rng.randrange(9300, 9900)])
    is_outlier = rng.random() < 0.03
    return {
        "jo_id": job_order["jo_id"],
        "product_id": (rng.choice(products) if rng.random() < 0.1 else job_order)[
            "product_id"
        ],
        "machine_id": maybe_null(rng.choice(machines[:-1])["machine_id"]),
        "date_id": maybe_null(int(f"{stage_date:%Y%m%d}")),
        "actual_output_units": maybe_null(
            rng.choice([0, 50_000, 1_250_000, plant.MAX_UNITS])
        ),
        "yield_pct": maybe_null(
            Decimal(
                rng.choice([0, 10_001, 15_000]) if is_outlier else yield_bps
            ).scaleb(-4)
        ),
        "batch_size": maybe_null(0 if is_outlier else job_order["batch_size"]),
    }


def _generate_warehouse(rng: Random) -> dict[str, list[dict]]:
    """Generate tables with missing, off-route and wrong-product fact rows. A third of the batches share one product."""
    product_keys = {
        (rng.choice(_PRODUCT_NAMES), generic, rng.choice(plant.DOSAGE_FORMS))
        for generic in _GENERICS * 4
    }
    products = [
        {
            "product_id": i * 3 - 9,
            "product_name": name,
            "generic_name": generic,
            "dosage_form": form,
        }
        for i, (name, generic, form) in enumerate(sorted(product_keys))
    ]
    machines = [
        {
            "machine_id": i,
            "machine_name": name,
            "is_active": rng.choice([True, True, False, None]),
        }
        | rng.choice(MACHINE_ROLES)._asdict()
        for i, name in enumerate(
            ["Drum 1", "PRESS A", "(none)", "ALL", "C/O TOLL", "\uffee", "😀", "PAN É"]
        )
    ]
    job_orders = [
        {
            "jo_id": i * 2**31 if i % 2 else -i,
            "jo_number": f"JO-{i}",
            "batch_size": rng.choice([1, 1000, 1000, 20_000, plant.MAX_UNITS]),
            "lot_number": rng.choice([None, "L1"]),
            "product_id": (products[0] if i % 3 == 0 else rng.choice(products))[
                "product_id"
            ],
        }
        for i in range(600)
    ]
    fact_rows = []
    for job_order in job_orders[5:]:
        blend_date = date(2024, 11, 1) + timedelta(rng.randrange(450))
        for stage in (stage for stage in plant.STAGES if rng.random() < 0.93):
            values = _generate_fact_row(rng, job_order, products, machines, blend_date)
            fact_rows.append({"fact_id": len(fact_rows), "stage": stage} | values)
    effective_dates = [
        date(2023, 1, 1),
        date(2025, 3, 1),
        date(2025, 7, 1),
        date(2040, 1, 1),
    ]
    target_keys = {
        tuple(map(rng.choice, (plant.STAGES, plant.DOSAGE_FORMS, effective_dates)))
        for _ in range(70)
    }
    targets = [
        {
            "target_id": i,
            "stage": stage,
            "dosage_form": form,
            "effective_date": effective_date,
        }
        | {
            "target_yield_pct": Decimal(
                rng.choice(["0", "95.99", "96", "96.5", "97", "100"])
            )
        }
        for i, (stage, form, effective_date) in enumerate(sorted(target_keys))
    ]
    return {
        "dim_product": products,
        "dim_machine": machines,
        "dim_job_order": job_orders,
        "fact_batch_production": fact_rows,
        "dim_stage_target": targets,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. The readable workbooks contain the same rows as the sheet."""
    rng = Random(seed)
    sheet = _generate_sheet(rng)
    files = make_workbooks(sheet)
    files |= {
        "~$big.xlsx": b"\x05owner",
        "cut short.xlsx": files["big.xlsx"][:700],
        "nothing.xlsx": b"",
    }
    corrections = {
        "ZINK OXID": "ZINK OXIDE",
        "ZINK OXIDE": "ZINC OXIDE",
        "ALPHAMINE\xa0": "ALPHAMINE",
        "B": "B",
    }
    return _generate_warehouse(rng) | {
        "batch_sheet": sheet,
        "batch_workbooks": [
            {
                "source_file": name,
                "received_at": datetime(2026, 3, 1),
                "file_bytes": content,
            }
            for name, content in files.items()
        ],
        "generic_corrections": [
            {"raw_name": raw, "corrected_name": fixed}
            for raw, fixed in corrections.items()
        ],
        "coating_exemptions": [
            {"product_name": name} for name in ("ALPHA", "ALPHA", None, "GAMMA")
        ],
        "machine_retirements": [
            {"machine_name": name}
            for name in ("PRESS A", "PRESS A", None, "drum 1", "ALL", "😀")
        ],
    }
