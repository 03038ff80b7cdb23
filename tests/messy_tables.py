"""Generate small input tables with far more data quality issues than real ones.

All data is synthetic test data, including the truncated and otherwise malformed response bodies.
"""

import datetime as dt
import json
import random

from support import quarter

QUALITY_DATES = [quarter(n) for n in (16, 17, 18, 20, 21, 22, 23, 24)]
ROSTER_DATES = [quarter(n) for n in (15, 16, 17, 18, 19, 21, 22, 23, 24)]
ENROLLMENT_DATES = [quarter(n) for n in (16, 18, 21, 22, 23)]
PULL_DATES = [quarter(n) for n in (24, 25, 26, 27)]

NUM_AGENCIES = 24
STAR_RATINGS = ["1", "2.5", "3", "3", "3", "3.5", "3.5", "4", "\xa04.5", "5.", "+.3e1"]
SUPPRESSED_VALUES = [None, "", "-", "Not Available"]
EDGE_CASE_NUMBERS = [
    *SUPPRESSED_VALUES,
    "NaN",
    "3f",
    "0x1p1",
    "50%",
    "4,5",
    "0",
    "-2",
    "3\n1",
]
OWNERSHIP_PERCENTAGES = [
    "100",
    "51",
    "62.5",
    "50",
    "49.995",
    "25",
    "33.335",
    "0",
    "1,000",
    "-INF",
    "",
    None,
]
OWNER_TYPES = [
    *["INDIVIDUAL"] * 9,
    "private-equity",
    "HOLDING  COMPANY",
    None,
    "Investment Firm",
    "PRIVATE EQUITY; HOLDING COMPANY",
    "bank or financial body",
]
OWNER_NAMES = [
    "Larkspur Capital, LLC",
    "LARKSPUR  CAPITAL",
    "Larkspur Capitals Inc.",
    "Ñandú Home Care Ltd",
    "ñandú home-care",
    "Inc LLC",
    "LLC",
    "-",
    "abc",
    "abcabc",
    "abcab",
    "\U00020000\U00020001 nursing group",
    "\U00020000\U00020002 nursing group",
    " ".join(f"partner{n}" for n in range(40)),
    " ".join(f"partner{n}" for n in range(2, 41)),
    None,
]
VALID_DATE_STRINGS = ["2023-02-28", "02/29/2024", " 2024-07-01\t"]
DATE_STRINGS = [*VALID_DATE_STRINGS, "2023-02-30", "2/3/2023", "0000-01-01", "", None]
UUIDS = [f"{n:08x}-aaaa-BBBB-cccc-0123456789ab" for n in range(12)]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    snapshots = {
        "quality_snapshots": _add_load_metadata(rng, _generate_quality_rows(rng)),
        "owner_snapshots": _add_load_metadata(rng, _generate_owner_rows(rng)),
        "enrollment_snapshots": _add_load_metadata(rng, _generate_enrollment_rows(rng)),
    }
    return {
        **snapshots,
        "source_registry": _build_source_registry(),
        "catalog_docs": _generate_catalog_docs(rng),
        "api_pages": _generate_api_pages(rng, snapshots),
        "archive_rows": _generate_archive_rows(rng),
        "measure_periods": _generate_measure_periods(rng),
        "performance_scores": _generate_performance_scores(rng),
        "owner_reviews": _generate_owner_reviews(rng),
    }


def _generate_ccn(rng: random.Random, agency: int) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(
            [None, " ", "nan", "None", "N/A", ".0", "-37", "+", "1234567.0", "é1"]
        )
    return rng.choice(["{:06}", "{:06}", "{}", "{}.0", "　{}\t"]).format(agency + 1)


def _generate_enrollment_id(rng: random.Random, enrollment: int) -> str | None:
    template = rng.choice([*["E{}"] * 20, " E{}\xa0", "e{}", " ", "?"])
    return template.format(enrollment).strip("?") or None


def _generate_star_rating(rng: random.Random) -> str | None:
    return rng.choice(EDGE_CASE_NUMBERS if rng.random() < 0.15 else STAR_RATINGS)


def _add_load_metadata(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return [
        row
        | {
            "row_ord": row_ord,
            "source_dataset_id": "stored",
            "loaded_at": dt.datetime.combine(
                row["snapshot_date"], dt.time(rng.choice([0, 23]))
            )
            + dt.timedelta(days=rng.choice([0] * 8 + [-1, 1, 100, 700])),
        }
        for row_ord, row in enumerate(rows)
    ]


def _generate_quality_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "snapshot_date": date,
            "cms_certification_number_ccn": _generate_ccn(rng, agency),
            "provider_name": rng.choice([f'Agency "{agency}"\n', "", None]),
            "state": rng.choice(["QA"] * 6 + [" qa", "ALL", "", None]),
            "quality_of_patient_care_star_rating": _generate_star_rating(rng),
            "hhcahps_survey_summary_star_rating": _generate_star_rating(rng),
            "type_of_ownership": rng.choice(
                ["Proprietary"] * 4 + ["NON-PROFIT ", None]
            ),
        }
        for date in QUALITY_DATES
        for agency in [*range(NUM_AGENCIES), 0, 0, 0, 1]
        if rng.random() < 0.88
    ]


def _generate_owner_rows(rng: random.Random) -> list[dict]:
    def generate_holding() -> dict:
        owner = rng.choice([*range(60), *[0] * 8])
        owner_id = rng.choice(
            [*[f"P{owner}"] * 6, f"C{owner % NUM_AGENCIES}", f" P{owner}", "", None]
        )
        return {
            "associate_id_owner": owner_id,
            "owner_name": (
                rng.choice(OWNER_NAMES) if rng.random() < 0.25 else f"Owner No. {owner}"
            ),
            "type_owner": rng.choice(OWNER_TYPES),
            "role_code_owner": rng.choice(["10", "10", "10", "10 ", "20", None]),
            "association_date_owner": rng.choice(DATE_STRINGS),
            "percentage_ownership": rng.choice(OWNERSHIP_PERCENTAGES),
        }

    rows, roster = [], []
    for enrollment in range(NUM_AGENCIES + 4):
        if enrollment % 5 != 1:
            roster = [generate_holding() for _ in range(rng.randint(1, 5))]
        for date in ROSTER_DATES:
            roster = [
                generate_holding() if rng.random() < 0.12 else holding
                for holding in roster
            ]
            if rng.random() < 0.92:
                rows += [
                    holding
                    | {
                        "snapshot_date": date,
                        "enrollment_id": _generate_enrollment_id(rng, enrollment),
                    }
                    for holding in roster
                ]
    return rows


def _generate_enrollment_rows(rng: random.Random) -> list[dict]:
    links = [(i, i % NUM_AGENCIES) for i in range(NUM_AGENCIES + 3)] + [(5, 6), (9, 10)]
    return [
        {
            "snapshot_date": date,
            "enrollment_id": _generate_enrollment_id(rng, enrollment),
            "ccn": _generate_ccn(rng, agency),
            "associate_id": rng.choice([f"C{enrollment}"] * 8 + ["C0", None]),
        }
        for date in ENROLLMENT_DATES
        for enrollment, agency in links
    ]


def _build_source_registry() -> list[dict]:
    sources = [
        ("hha_quality", "pdc", "agency RATINGS", True),
        ("hha_owners", "dcat", "Owner Roster", None),
        ("hha_enrollments", "dcat", "Enrollment Register", True),
        ("odd/key: 100%", "pdc", "100%_[x]", False),
        ("007", "pdc", "CLÍNICA", False),
        ("same dataset", "pdc", "clínica m", False),
        ("anything", "dcat", "", False),
        ("misspelt", "pdc", "Agncy Ratngs", False),
        ("far off", "dcat", "\xa0owner " + "z" * 60, False),
        ("blank", "pdc", " " * 70, False),
    ]
    return [
        dict(zip(["source_key", "portal", "title_match", "is_required"], s))
        for s in sources
    ]


def _generate_catalog_docs(rng: random.Random) -> list[dict]:
    distributions = [
        None,
        7,
        '{"identifier": "inside a string"}',
        {},
        {"identifier": 5, "%Ref:downloadURL": "not reached"},
        {"identifier": "", "%Ref:downloadURL": "from download"},
        {
            "identifier": [],
            "%Ref:downloadURL": [{"identifier": "from list"}, {"identifier": "no"}],
        },
        {"identifier": None, "%Ref:downloadURL": [{"identifier": 3}]},
        {"%Ref:downloadURL": []},
        {"%Ref:downloadURL": ""},
        {
            "identifier": "[bracketed]",
            "accessURL": 4,
            "downloadURL": f"/DataSet/{UUIDS[9]}/x",
        },
        {"accessURL": f"/data/{UUIDS[10]}", "downloadURL": [f"/dataset/{UUIDS[10]}"]},
        {"accessURL": f"/dataset/{UUIDS[11]}", "downloadURL": f"/dataset/{UUIDS[10]}"},
    ]

    def generate_noise_item():
        item = {
            "title": rng.choice(
                ["Agency Ratings (old)", "Ex-Owner list", 'Say "$1" \\', "", 5, None]
            ),
            "modified": rng.choice(["2020-01-01", "2020-01-01", "2020-06", 2030, None]),
            "distribution": rng.choice(
                [rng.sample(distributions, 3)] * 5 + [None, "[1]", {"a": 1}]
            ),
        }
        return rng.choice([item] * 8 + [None, [item], json.dumps(item), {}])

    def build_target_item(title: str, uuid_index: int) -> dict:
        distribution = {
            "identifier": UUIDS[uuid_index],
            "accessURL": f"/dataset/{UUIDS[uuid_index]}",
        }
        return {
            "title": title,
            "modified": "2026-01-01",
            "distribution": [1, distribution],
        }

    items_by_portal = {
        "pdc": [
            build_target_item("Agency Ratings", 0),
            build_target_item("A 100%_[x]", 3),
            build_target_item("Clínica Móvil", 4),
        ],
        "dcat": [
            build_target_item("Owner Roster", 1),
            build_target_item("Enrollment Register", 2),
        ],
    }
    malformed_bodies = [
        None,
        "",
        "<html>",
        '[{"title": "cut',
        "[{'title': 'x'}]",
        '{"title": "x"}',
        "[{}] [",
    ]
    documents = [("ftp", PULL_DATES[0], "[{}]"), ("pdc", quarter(30), None)]
    for date in PULL_DATES:
        for portal, items in items_by_portal.items():
            for doc_items in (items[date == PULL_DATES[2] :], []):
                doc_items = doc_items + [generate_noise_item() for _ in range(8)]
                body = (
                    doc_items if portal == "pdc" else {"dataset": doc_items, "other": 1}
                )
                documents.append(
                    (portal, date, json.dumps(body, indent=rng.choice([None, 1])))
                )
            documents += [
                (portal, date, body) for body in rng.sample(malformed_bodies, 3)
            ]
    rng.shuffle(documents)
    return [
        {"doc_id": doc_id, "portal": portal, "pull_date": date, "body": body}
        for doc_id, (portal, date, body) in enumerate(documents)
    ]


def _generate_api_pages(
    rng: random.Random, snapshots: dict[str, list[dict]]
) -> list[dict]:
    def serialize_snapshot(table: str, header_to_column: dict[str, str]) -> list[str]:
        rows = [row for row in snapshots[table] if row["snapshot_date"] == quarter(22)]
        return [
            json.dumps(
                {header: row[column] for header, column in header_to_column.items()}
            )
            for row in rows
        ]

    star_col = "quality_of_patient_care_star_rating"
    ccn_col = "cms_certification_number_ccn"
    edge_cases = [
        "{}",
        '{"A": 1, "Snapshot Date": true, "A": "last", "%": null}',
        '{"A": 1234567890.0, "b.c": {"x": [0.5, "é"], "y": 0.00025}, "Row Ord": ""}',
        '{"A": "1.5E7", "b.c": ": 123456789.5", "%": 100.0}',
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        '{"results": [{"A"',
        '{"results": [1], "data": [null]}',
        "null",
    ]
    malformed_bodies += [
        '{"results": {}, "data": "x"}',
        '{"results": [], "data": []} trailing',
    ]
    pages = []
    for pull_index, date in enumerate(PULL_DATES):
        owner_id_mapping = (
            {"Associate ID": "associate_id_owner"} if pull_index != 1 else {}
        )
        enrollment_header = "Enrollment No." if pull_index == 3 else "ENRLMT_ID"
        datasets = [
            (
                "pdc",
                serialize_snapshot(
                    "quality_snapshots", {"PRVDR NUM": ccn_col, "Star-Rating": star_col}
                ),
            ),
            (
                "dcat",
                serialize_snapshot(
                    "owner_snapshots",
                    {
                        "EnrollmentID": "enrollment_id",
                        "Type (Owner)": "type_owner",
                        **owner_id_mapping,
                    },
                ),
            ),
            (
                "dcat",
                serialize_snapshot(
                    "enrollment_snapshots",
                    {enrollment_header: "enrollment_id", "CCN": "ccn"},
                ),
            ),
            ("pdc", edge_cases * 6 + ['{"a": 1}'] * (pull_index == 1)),
            ("pdc", [["{}"], [], edge_cases, edge_cases * 9][pull_index]),
            ("ftp", edge_cases),
        ]
        for dataset_index, (portal, records) in enumerate(datasets):
            for offset in range(0, len(records) + 25, 10):
                json_array = f"[{', '.join(records[offset : offset + rng.choice([10, 10, 10, 13])])}]"
                is_pdc = portal == "pdc"
                templates = (
                    ['{"results": %s, "data": 1}']
                    if is_pdc
                    else ["\n%s", '{"data":%s}']
                )
                valid_body = (
                    rng.choice(templates) % json_array
                    if offset < len(records)
                    else "{}"
                )
                attempts = [[valid_body]] * 3 + [
                    [rng.choice(malformed_bodies), valid_body],
                    [valid_body, '{"data": null}'],
                ]
                if dataset_index >= 3 and pull_index == 3:
                    attempts += [[], [rng.choice(malformed_bodies)]]
                pages += [
                    (portal, UUIDS[dataset_index], date, offset, body)
                    for body in rng.choice(attempts)
                ]
    rows = [
        dict(zip(["portal", "dataset_id", "pull_date", "page_offset", "body"], page))
        | {
            "page_id": page_id,
            "page_size": 10,
            "fetched_at": dt.datetime(2026, 1, 1)
            + dt.timedelta(days=rng.randrange(300)),
        }
        for page_id, page in enumerate(pages)
    ]
    return rows + rng.sample(rows, 20)


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    value_factories = {
        "key": lambda: _generate_ccn(rng, rng.randrange(6)),
        "star": lambda: _generate_star_rating(rng),
        "link": lambda: _generate_enrollment_id(rng, rng.randrange(6)),
        "text": lambda: rng.choice(OWNER_TYPES),
    }
    releases = [
        (
            "hha_quality",
            0,
            {"﻿CCN*": "key", "Provider Number": "key", "Star\nRating": "star"},
        ),
        (
            "hha_quality",
            1,
            {"ccn": "key", "star rating": "star", "STATE": "text", "%": "text"},
        ),
        (
            "hha_quality",
            2,
            {"CCN": "key", "Star Rating": "star", "star-rating": "star"},
        ),
        (
            "hha_quality",
            3,
            {"prvdr__num": "key", "Star Rating": "star", "_Región _ x": "text"},
        ),
        ("hha_quality", 4, {"StarRating": "star"}),
        ("hha_quality", 5, {}),
        ("hha_owners", 0, {"ENRLMT_ID": "link", "Pct. Ownership": "star"}),
        (
            "hha_owners",
            1,
            {"EnrollmentID": "link", "Associate ID": "star", "Owner Type": "text"},
        ),
        (
            "hha_owners",
            3,
            {"enrollment id": "link", "Role Text Owner": "text", "type owner": "text"},
        ),
        ("hha_enrollments", 1, {"Enrollment ID": "link", "CCN": "key"}),
        ("hha_enrollments", 2, {"Enrollment ID": "link", "Provider Number": "key"}),
        ("hha_enrollments", 3, {"Enrollment ID": "link", "Certification #": "key"}),
        ("unknown", 0, {"x": "text", "": "text"}),
    ]
    rows = []
    for source, quarter_index, headers in releases:
        for _ in range(14):
            duplicated_headers = [*headers.items()] * 2
            cells = [
                (header, value_factories[kind]())
                for header, kind in duplicated_headers
                if rng.random() < 0.7
            ]
            cells = [
                {"raw_header": h, "raw_value": v} for h, v in [*cells, (None, "x")]
            ] + [None]
            rng.shuffle(cells)
            cells = rng.choice([cells] * 10 + [[], None])
            rows.append(
                {
                    "source_key": source,
                    "snapshot_date": quarter(quarter_index),
                    "cells": cells,
                }
            )
    rng.shuffle(rows)
    return [row | {"row_ord": row_ord} for row_ord, row in enumerate(rows)]


def _generate_measure_periods(rng: random.Random) -> list[dict]:
    return [
        {
            "snapshot_date": rng.choice(QUALITY_DATES),
            "measure_code": rng.choice(
                ["quality_star"] * 3 + ["survey_star", "other", None]
            ),
            "period_start": rng.choice(DATE_STRINGS[:4]),
            "period_end": rng.choice([*DATE_STRINGS, "2025-08-31", "12/31/2024"]),
        }
        for _ in range(70)
    ]


def _generate_performance_scores(rng: random.Random) -> list[dict]:
    rows = [
        {
            "score_id": score_id,
            "ccn": _generate_ccn(rng, rng.randrange(NUM_AGENCIES + 2)),
            "performance_year": rng.choice([2023, 2024, 2025, None]),
            "total_performance_score": _generate_star_rating(rng),
            "published_on": rng.choice([quarter(20), quarter(21), None]),
        }
        for score_id in range(150)
    ]
    return rows + rows[:9]


def _generate_owner_reviews(rng: random.Random) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "associate_id_owner": f"P{rng.randrange(70)}",
            "is_financial": rng.choice([True, False, False, None]),
            "reviewed_on": quarter(rng.choice([22, 23, 24])),
        }
        for review_id in range(90)
    ]
