"""Edge-case rows for the input tables. All names and malformed text are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.sources.tables import SCHEMAS
from tests.support import (
    make_arrow_table,
    make_dealer,
    make_grant,
    make_listing,
    member,
)

NUMBERS = [
    "+12",
    " 12 ",
    "0012",
    "\t12",
    "12\n",
    "1 2",
    "12.0",
    "1e3",
    "٣",
    "",
    " ",
    "-",
]
NUMBERS += ["2147483647", "2147483648", "-2147483648"]
DATES = ["2025-02-30", "2025-1-5", " 2025-10-04", "2025-10-04\n", "0000-01-01", ""]
DATES += ["2024-02-29", "2025-09-28", "2026-01-18"]
TEXTS = [
    'a,"b"',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "cr\r",
    "# hash",
    " padded ",
]
TEXTS += ["", "NULL", "l'été", "🚗", "ｚ", None, "x␊y␍", "50%0A", "%0D␊%25\n"]


def _make_listings() -> list[dict]:
    overrides = [
        {column: value}
        for column in ("price", "km", "year_immat", "nb_photos")
        for value in NUMBERS
    ]
    overrides += [{"sale_date": value} for value in DATES]
    for column in ("concession_id", "group_id", "model_id", "brand", "version", "etat"):
        overrides += [{column: value} for value in TEXTS]
    overrides += [
        {"concession_id": f"TWIN-{i}", "group_id": f"GRP-0{i}", "price": "900000000"}
        for i in (1, 2)
    ]
    overrides += [
        {"model": spelling} for spelling in ("BRISANNE", "Brisanne ", "Brisânne")
    ]
    rows = [
        make_listing(listing_id=f"ODD-{i}", **override)
        for i, override in enumerate(overrides)
    ]
    rows += [make_listing(listing_id=value) for value in TEXTS]
    rows += [
        make_listing(listing_id="TIED", price=price, brand=brand)
        for price in ("9", "10")
        for brand in (None, "")
    ]
    return (
        rows
        + [{"arrived_at": datetime(2026, 1, 10)}]
        + [make_listing(listing_id="FLOOD")] * 2000
    )


def _make_files() -> list[dict]:
    header = "price,km,listing_id,concession_id"
    line = "9000,10,LATE-1,CON-001"
    contents = {
        "sale_date=2026-01-20/blank start.csv": f"\n\r\n{header}\n\n{line}\r\n \n,\n",
        "sale_date=2026-01-20/header+again%20é.csv": f"{header}\n{header}\n{line}\n9100,10,LATE-1",
        "sale_date=2026-01-20/_resent.csv": f"{header},brand\n{line},x␊y%0A",
        "sale_date=2026-01-20/.resent.csv": f"{header}\n{line}",
        "sale_date=2026-01-20/quoted.csv": (
            '"price","km","listing_id","a ""b""",brand\n"1","2","x,""y""","z,",""\n3,4,"""",,"a"'
        ),
        "sale_date=2025-10-04/correction.csv": f"{header},sale_date\n7,7,FLOOD,CON-000,2020-01-01,surplus\n",
        "sale_date=2025-10-06/header only.csv": f"{header},never_filled\n",
        "sale_date=2025-10-07/empty.csv": "\r\n\n",
        "sale_date=2026-02-30/impossible.csv": f"{header},rate,Price\n{line},99999999999,1\n{line}, -1.5 ,2\n",
        "sale_date=2026-1-5/resent.csv": f"{header}\n{line}\n",
        "sale_date=2026-01-21/deeper/resent.csv": f"{header}\n{line}\n",
        "undated.csv": f"{header}\n{line}\n",
        "sale_date=2026-01-22/long.csv": header
        + "".join(f"\n{i + 1},0,BULK-{i % 900},CON-002" for i in range(3000)),
    }
    return [
        {
            "file_path": f"sales/{path}",
            "arrived_at": datetime(2026, 1, 27),
            "content": content,
        }
        for path, content in contents.items()
    ]


def _make_members() -> list[dict]:
    nested_groups = [member(f"level-{i}", f"level-{i + 1}", "group") for i in range(13)]
    return nested_groups + [
        member("level-13", "level-4", "group"),
        member("level-2", "level-2", "group"),
        member("o'deep", "level-0"),
        member("o'deep", "dir-grp-04", "group"),
        member("follower", "o'deep"),
        member("twin watcher", "dir-grp-01"),
        member("twin watcher", "dir-grp-02"),
        member("chief", "all-staff"),
        member("setup@hq.example", "dir-grp-05"),
        member("svc-stock-01", "dir-grp-02"),
    ]


def _make_usage() -> list[dict]:
    return [
        {
            "record_id": day,
            "sku_name": "ODD_SKU",
            "usage_quantity": Decimal(quantity),
            "usage_start_time": datetime(2026, 2, day),
            "usage_date": date(2026, 2, day),
            "custom_tags": {"project": "showroom"},
            "usage_metadata": {"dlt_pipeline_id": "odd-flow"},
        }
        for day, quantity in enumerate(
            ["-0.00005", "999999999999.999999", "0.00005", "1", "1"], start=1
        )
    ]


def _make_prices() -> list[dict]:
    def make_price(start_day: int, end_day: int, amount: str | None) -> dict:
        validity = {
            "price_start_time": datetime(2026, 2, start_day),
            "price_end_time": datetime(2026, 2, end_day),
        }
        return {
            "sku_name": "ODD_SKU",
            **validity,
            "pricing": {"default": amount and Decimal(amount)},
        }

    overlapping = [
        make_price(2, 4, "999999.9999"),
        make_price(3, 4, "1"),
        make_price(3, 4, "1"),
    ]
    return [
        make_price(1, 2, "1"),
        *overlapping,
        make_price(4, 5, None),
        make_price(5, 1, "1"),
    ]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    def make_change(
        change_id: int, change_kind: str, group_id: str | None = None
    ) -> dict:
        metadata = {
            "change_id": change_id,
            "change_kind": change_kind,
            "changed_at": datetime(2026, 1, 1),
        }
        return metadata | make_grant("o'deep", group_id)

    pipeline = {
        "pipeline_id": "odd-flow",
        "tags": {"project": "showroom"},
        "change_time": datetime(2026, 1, 1),
    }
    return {
        "car_listings": _make_listings(),
        "landing_files": _make_files(),
        "dim_concession": [
            make_dealer(
                "TWIN-1",
                "GRP-01",
                concession_name="Jumeaux",
                group_name="Commun",
                size="s",
            ),
            make_dealer(
                "TWIN-2",
                "GRP-02",
                concession_name="Jumeaux",
                group_name="Commun",
                size="s",
            ),
            make_dealer("IDLE", "GRP-12", size="XXL"),
        ],
        "user_group_mapping": [
            *[
                make_grant("level-13", "GRP-03"),
                make_grant("level-9", "GRP-06"),
                make_grant("level-11", "GRP-06"),
            ],
            *[make_grant("o'deep", "GRP-07", None)] * 2,
            *[make_grant("chief", "GRP-01", True), make_grant("chief", "GRP-02")],
            *[make_grant("setup@hq.example")] * 2,
            *[make_grant(None, "GRP-01", True), make_grant(None)],
            *[
                make_grant("lead@hq.example", "l'été"),
                make_grant("lead@hq.example", "back\\slash\\"),
            ],
        ],
        "mapping_changes": [
            make_change(3, "upsert", "GRP-08"),
            make_change(1, "revoke"),
            make_change(2, "reassign"),
            make_change(4, "audit"),
        ],
        "directory_members": _make_members(),
        "billing_usage": _make_usage(),
        "list_prices": _make_prices(),
        "etl_flows": [pipeline, pipeline, pipeline | {"name": "100% Showroom_"}],
    }


def write_with_edge_cases(sample_dir: Path, output_dir: Path) -> str:
    edge_case_rows = _make_edge_case_rows()
    for table_name in SCHEMAS:
        edge_case_table = make_arrow_table(
            table_name, edge_case_rows.get(table_name, [])
        )
        sample_table = pq.read_table(sample_dir / f"{table_name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
